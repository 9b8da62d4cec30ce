-- The product funnel summed per category, every category of the pages table.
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
), cats AS (SELECT DISTINCT product_category FROM site_pages WHERE product_category IS NOT NULL)
SELECT c.product_category, CAST(coalesce(sum(views), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(cart_adds), 0) AS BIGINT) AS cart_adds,
       CAST(coalesce(sum(abandoned), 0) AS BIGINT) AS abandoned,
       CAST(coalesce(sum(purchased), 0) AS BIGINT) AS purchased
FROM cats c LEFT JOIN funnel f ON f.product_category = c.product_category
GROUP BY c.product_category
