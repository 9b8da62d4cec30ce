-- Views and cart adds per product category.
WITH ev AS (SELECT DISTINCT * FROM web_events)
SELECT p.product_category, count(*) FILTER (WHERE event_type = 1) AS views,
       count(*) FILTER (WHERE event_type = 2) AS cart_adds
FROM ev JOIN site_pages p ON p.page_id = ev.page_id
WHERE p.product_category IS NOT NULL
GROUP BY p.product_category
