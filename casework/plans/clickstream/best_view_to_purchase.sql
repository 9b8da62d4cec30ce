-- Product with the highest purchases per view.
WITH ev AS (SELECT DISTINCT * FROM web_events), bought AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
funnel AS (
    SELECT p.product_id, p.page_name AS product_name, p.product_category,
           count(*) FILTER (WHERE ev.event_type = 1) AS views,
           count(*) FILTER (WHERE ev.event_type = 2) AS cart_adds,
           count(*) FILTER (WHERE ev.event_type = 2 AND b.visit_id IS NULL) AS abandoned,
           count(*) FILTER (WHERE ev.event_type = 2 AND b.visit_id IS NOT NULL) AS purchased
    FROM site_pages p
    LEFT JOIN ev ON ev.page_id = p.page_id
    LEFT JOIN bought b ON b.visit_id = ev.visit_id
    WHERE p.product_id IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, product_name, views, purchased,
       CAST(((2 * purchased * 10000 + views) // (2 * views)) / 100.0 AS DECIMAL(7,2)) AS pct
FROM funnel WHERE views > 0
ORDER BY purchased / views DESC, product_id LIMIT 1
