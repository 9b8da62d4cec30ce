-- Share of all visits with a cart add and no purchase.
WITH v AS (SELECT visit_id, max(CASE WHEN event_type = 2 THEN 1 ELSE 0 END) AS a,
                  max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS b FROM web_events GROUP BY 1),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE a = 1 AND b = 0) AS d FROM v)
SELECT n AS visits, d AS dropped, CAST(((2 * d * 10000 + n) // (2 * n)) / 100.0 AS DECIMAL(5,2)) AS pct FROM t
