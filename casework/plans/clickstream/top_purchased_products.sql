-- Three products most often added to cart in purchasing visits.
WITH ev AS (SELECT DISTINCT * FROM web_events), bought AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
counts AS (
    SELECT p.product_id, count(*) AS purchases
    FROM ev JOIN site_pages p ON p.page_id = ev.page_id
    JOIN bought b ON b.visit_id = ev.visit_id
    WHERE ev.event_type = 2 AND p.product_id IS NOT NULL
    GROUP BY p.product_id
), ranked AS (SELECT *, row_number() OVER (ORDER BY purchases DESC, product_id) AS product_rank FROM counts),
names AS (SELECT product_id, arg_min(page_name, page_id) AS product_name FROM site_pages
          WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT CAST(product_rank AS INTEGER) AS product_rank, r.product_id, n.product_name, purchases
FROM ranked r LEFT JOIN names n ON n.product_id = r.product_id WHERE product_rank <= 3
