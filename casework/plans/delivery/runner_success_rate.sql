-- Percent of each runner's trips that were delivered.
WITH tr AS (
    SELECT order_id, runner_id,
           CAST(try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
           CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS distance_km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS duration_min,
           CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL
                ELSE trim(cancellation) END AS cancellation
    FROM runner_trips
), dtr AS (SELECT * FROM tr WHERE cancellation IS NULL), s AS (SELECT runner_id, count(*) AS a, count(*) FILTER (WHERE cancellation IS NULL) AS d FROM tr GROUP BY runner_id)
SELECT runner_id, a AS assigned, d AS delivered,
       CAST(((2 * d * 1000 + a) // (2 * a)) / 10.0 AS DECIMAL(4,1)) AS success_pct
FROM s
