-- Per hour: deliveries and runners under way, and the most at one start or hour's beginning.
WITH runs AS (
    SELECT runner_id, try_strptime(pickup_time, '%Y-%m-%d %H:%M:%S') AS s,
           try_cast(regexp_extract(duration, '(\d+)', 1) AS INTEGER) AS m
    FROM runner_trips WHERE coalesce(lower(trim(cancellation)), '') IN ('', 'null')
), r AS (SELECT runner_id, s, s + to_minutes(m) AS e FROM runs WHERE s IS NOT NULL AND m > 0),
h AS (
    SELECT runner_id, s, e, unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 SECOND, INTERVAL 1 HOUR)) AS hour_start
    FROM r
), moments AS (SELECT DISTINCT hour_start, greatest(s, hour_start) AS t FROM h),
load AS (SELECT m.hour_start, m.t, count(*) AS n FROM moments m JOIN h ON h.hour_start = m.hour_start AND h.s <= m.t AND m.t < h.e GROUP BY ALL)
SELECT hour_start, count(*) AS deliveries, count(DISTINCT runner_id) AS runners,
       (SELECT max(n) FROM load WHERE load.hour_start = h.hour_start) AS peak
FROM h GROUP BY hour_start
