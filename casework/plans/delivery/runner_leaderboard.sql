-- Per runner and Monday week: trips, deliveries, success rate, mean speed and rank.
WITH tr AS (
    SELECT order_id, runner_id,
           CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS mins,
           cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') AS delivered
    FROM runner_trips
), wk AS (SELECT order_id, CAST(date_trunc('week', min(order_time)) AS DATE) AS week_start FROM pizza_lines GROUP BY 1),
g AS (
    SELECT week_start, runner_id, count(*) AS trips, count(*) FILTER (WHERE delivered) AS d,
           sum(km) FILTER (WHERE delivered AND mins > 0 AND km IS NOT NULL) AS km,
           sum(mins) FILTER (WHERE delivered AND mins > 0 AND km IS NOT NULL) AS mins
    FROM tr JOIN wk USING (order_id) GROUP BY ALL
), r AS (
    SELECT week_start, runner_id, trips, d AS delivered,
           CAST(((2 * d * 1000 + trips) // (2 * trips)) / 10.0 AS DECIMAL(4,1)) AS success_pct,
           CASE WHEN mins > 0 THEN CAST(((2 * CAST(km * 6000 AS HUGEINT) + mins) // (2 * mins)) / 100.0 AS DECIMAL(10,2)) END AS avg_speed_kmh
    FROM g
)
SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY delivered DESC, success_pct DESC, avg_speed_kmh DESC NULLS LAST) AS INTEGER) AS week_rank
FROM r
