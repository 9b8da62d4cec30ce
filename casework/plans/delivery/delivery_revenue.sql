-- Revenue, revenue with extras fee, runner pay and profit of delivered orders.
WITH tr AS (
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
    FROM pizza_lines
),
r AS (SELECT sum(CASE WHEN pizza_id = 1 THEN 12 ELSE 10 END) AS rev, sum(len(el)) AS x
      FROM parsed WHERE order_id IN (SELECT order_id FROM dtr)),
p AS (SELECT sum(coalesce(distance_km, 0) * 0.30) AS pay FROM dtr)
SELECT CAST(rev AS DECIMAL(22,2)) AS revenue, CAST(rev + x AS DECIMAL(22,2)) AS revenue_with_extras,
       CAST(pay AS DECIMAL(22,2)) AS runner_pay, CAST(rev - pay AS DECIMAL(22,2)) AS profit
FROM r, p
