-- Share of each first-start month's customers on a paid plan 1, 3 and 6 months later.
WITH d AS (SELECT DISTINCT * FROM plan_changes),
f AS (SELECT customer_id, min(start_date) AS first_start FROM d GROUP BY 1),
e AS (SELECT max(start_date) AS data_end FROM d),
t AS (
    SELECT f.customer_id, f.first_start, h.n AS months_after, CAST(f.first_start + to_months(h.n) AS DATE) AS target
    FROM f, e, (VALUES (1), (3), (6)) h(n)
    WHERE CAST(f.first_start + to_months(h.n) AS DATE) <= e.data_end
), p AS (
    SELECT t.customer_id, t.first_start, t.months_after, arg_max(d.plan_id, (d.start_date, d.plan_id)) AS plan_id
    FROM t JOIN d ON d.customer_id = t.customer_id AND d.start_date <= t.target GROUP BY ALL
), g AS (
    SELECT CAST(date_trunc('month', first_start) AS DATE) AS cohort_month, months_after, count(*) AS c,
           count(*) FILTER (WHERE plan_id IN (1, 2, 3)) AS paying
    FROM p GROUP BY ALL
)
SELECT cohort_month, CAST(months_after AS INTEGER) AS months_after, c AS customers, paying,
       CAST(((2 * paying * 10000 + c) // (2 * c)) / 100.0 AS DECIMAL(5,2)) AS pct
FROM g
