-- Delivered distinct lines per customer with and without changes.
WITH dl AS (SELECT DISTINCT * FROM pizza_lines), tr AS (
    SELECT order_id, runner_id,
           CAST(try_strptime(trim(pickup_time), '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS pickup_time,
           CAST(nullif(regexp_extract(distance, '(\d+(\.\d+)?)', 1), '') AS DECIMAL(8,2)) AS distance_km,
           CAST(nullif(regexp_extract(duration, '(\d+)', 1), '') AS INTEGER) AS duration_min,
           CASE WHEN cancellation IS NULL OR lower(trim(cancellation)) IN ('', 'null') THEN NULL
                ELSE trim(cancellation) END AS cancellation
    FROM runner_trips
), dtr AS (SELECT * FROM tr WHERE cancellation IS NULL), parsed AS (
    SELECT *,
        list_transform(list_filter(list_transform(string_split(coalesce(exclusions, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS xl,
        list_transform(list_filter(list_transform(string_split(coalesce(extras, ''), ','), lambda x: trim(x)),
                                   lambda x: regexp_full_match(x, '\d+')), lambda x: CAST(x AS INTEGER)) AS el
    FROM dl
)
SELECT customer_id,
       count(*) FILTER (WHERE len(xl) > 0 OR len(el) > 0) AS changed,
       count(*) FILTER (WHERE NOT (len(xl) > 0 OR len(el) > 0)) AS unchanged,
       count(*) FILTER (WHERE len(xl) > 0 AND len(el) > 0) AS both_changes
FROM parsed WHERE order_id IN (SELECT order_id FROM dtr) GROUP BY customer_id
