-- Product whose viewing visits most often purchased anything.
WITH v AS (SELECT DISTINCT p.product_id, e.visit_id FROM web_events e JOIN site_pages p ON p.page_id = e.page_id
           WHERE e.event_type = 1 AND p.product_id IS NOT NULL),
b AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
r AS (SELECT product_id, count(*) AS vv, count(b.visit_id) AS pv FROM v LEFT JOIN b USING (visit_id) GROUP BY 1)
SELECT product_id, vv AS view_visits, pv AS purchase_visits,
       CAST(((2 * pv * 10000 + vv) // (2 * vv)) / 100.0 AS DECIMAL(7,2)) AS pct
FROM r ORDER BY pv / vv DESC, product_id LIMIT 1
