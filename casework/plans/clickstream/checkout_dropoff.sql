-- Share of all visits that viewed the checkout page and did not purchase.
WITH v AS (
    SELECT e.visit_id,
           max(CASE WHEN e.event_type = 1 AND p.page_name = 'Checkout' THEN 1 ELSE 0 END) AS saw,
           max(CASE WHEN e.event_type = 3 THEN 1 ELSE 0 END) AS bought
    FROM web_events e LEFT JOIN site_pages p ON p.page_id = e.page_id
    GROUP BY e.visit_id
), t AS (SELECT count(*) AS visits, sum(CASE WHEN saw = 1 AND bought = 0 THEN 1 ELSE 0 END) AS d FROM v)
SELECT visits, CAST(d AS BIGINT) AS dropped,
       CAST(((2 * d * 10000 + visits) // (2 * visits)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM t
