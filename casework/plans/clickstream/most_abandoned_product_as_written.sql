-- Product with the most cart adds in visits without a purchase.
SELECT p.product_id, count(*) AS abandoned FROM web_events e JOIN site_pages p ON p.page_id = e.page_id
WHERE e.event_type = 2 AND p.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM web_events x WHERE x.event_type = 3 AND x.visit_id = e.visit_id)
GROUP BY 1 ORDER BY abandoned DESC, product_id LIMIT 1
