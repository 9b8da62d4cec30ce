-- Distinct visits with a view and with a cart add per category.
SELECT p.product_category,
       count(DISTINCT CASE WHEN e.event_type = 1 THEN e.visit_id END) AS view_visits,
       count(DISTINCT CASE WHEN e.event_type = 2 THEN e.visit_id END) AS cart_visits
FROM web_events e LEFT JOIN site_pages p ON p.page_id = e.page_id
WHERE e.event_type IN (1, 2) GROUP BY 1
