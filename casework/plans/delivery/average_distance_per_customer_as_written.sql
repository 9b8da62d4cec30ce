-- Mean delivered distance in kilometres.
WITH tr AS (
    SELECT CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS mins
    FROM runner_trips WHERE cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null')
), t AS (SELECT CAST(sum(km) * 100 AS HUGEINT) AS s, count(km) AS n FROM tr)
SELECT CAST(((2 * s // 10 + n) // (2 * n)) / 10.0 AS DECIMAL(10,1)) AS avg_km FROM t
