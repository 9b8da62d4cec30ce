-- Mean discount percentage over lines.
WITH t AS (SELECT sum(discount) AS s, count(discount) AS n FROM basket_lines)
SELECT CAST(((2 * s * 10 + n) // (2 * n)) / 10.0 AS DECIMAL(10,1)) AS avg_discount FROM t
