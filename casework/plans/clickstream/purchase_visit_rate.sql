-- Share of visits with a purchase event.
WITH v AS (SELECT visit_id, max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS p
           FROM web_events GROUP BY visit_id),
t AS (SELECT count(*) AS visits, sum(p) AS pv FROM v)
SELECT visits, CAST(pv AS BIGINT) AS purchase_visits,
       CAST(((2 * pv * 10000 + visits) // (2 * visits)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM t
