-- Leading product of each funnel stage.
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
), long AS (
    SELECT 'views' AS stage, product_id, product_name, views AS stage_count FROM funnel
    UNION ALL SELECT 'cart_adds', product_id, product_name, cart_adds FROM funnel
    UNION ALL SELECT 'abandoned', product_id, product_name, abandoned FROM funnel
    UNION ALL SELECT 'purchased', product_id, product_name, purchased FROM funnel
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY stage ORDER BY stage_count DESC, product_id) AS rn FROM long
)
SELECT stage, product_id, product_name, stage_count FROM ranked WHERE rn = 1
