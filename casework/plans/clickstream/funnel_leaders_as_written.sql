-- Product with the most view, cart-add and purchase events.
SELECT p.product_id, count(*) AS events FROM web_events e JOIN site_pages p ON p.page_id = e.page_id
WHERE e.event_type IN (1, 2, 3) AND p.product_id IS NOT NULL
GROUP BY 1 ORDER BY events DESC, product_id LIMIT 1
