-- Share of lines by member flag.
WITH p AS (SELECT member, count(prod_id) AS n FROM basket_lines GROUP BY 1), t AS (SELECT sum(n) AS t FROM p)
SELECT member, n AS lines, CAST(((2 * n * 1000 + t) // (2 * t)) / 10.0 AS DECIMAL(4,1)) AS pct FROM p, t
