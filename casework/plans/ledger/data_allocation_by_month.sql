-- Monthly storage need under previous-month, 30-day-average and peak rules, from a full day series.
WITH dn AS (SELECT customer_id, txn_date AS d, sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) AS net FROM ledger_txns GROUP BY ALL),
le AS (SELECT CAST(last_day(max(txn_date)) AS DATE) AS e, CAST(date_trunc('month', min(txn_date)) AS DATE) AS f FROM ledger_txns),
days AS (
    SELECT customer_id, CAST(unnest(generate_series(min(d), (SELECT e FROM le), INTERVAL 1 DAY)) AS DATE) AS d
    FROM dn GROUP BY customer_id
), bal AS (
    SELECT days.customer_id, days.d, sum(coalesce(dn.net, 0)) OVER (PARTITION BY days.customer_id ORDER BY days.d) AS b,
           min(days.d) OVER (PARTITION BY days.customer_id) AS first_day
    FROM days LEFT JOIN dn USING (customer_id, d)
), months AS (
    SELECT CAST(unnest(generate_series((SELECT f FROM le), (SELECT e FROM le), INTERVAL 1 MONTH)) AS DATE) AS m
),
me AS (SELECT m, CAST(last_day(m) AS DATE) AS e FROM months),
prevc AS (
    SELECT me.m, sum(greatest(b, 0)) AS v FROM me JOIN bal ON bal.d = me.m - INTERVAL 1 DAY GROUP BY 1
), avg30 AS (
    SELECT m, sum(greatest(a, 0)) AS v FROM (
        SELECT me.m, customer_id,
               CAST(sign(sum(b)) * ((2 * abs(sum(b)) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(20,2)) AS a
        FROM me JOIN bal ON bal.d BETWEEN me.e - INTERVAL 29 DAY AND me.e GROUP BY ALL) GROUP BY 1
), peak AS (
    SELECT m, sum(greatest(p, 0)) AS v FROM (
        SELECT me.m, customer_id, max(b) AS p FROM me JOIN bal ON bal.d BETWEEN me.m AND me.e GROUP BY ALL) GROUP BY 1
)
SELECT months.m AS month_start, CAST(coalesce(prevc.v, 0) AS BIGINT) AS option_prev_month,
       CAST(coalesce(avg30.v, 0) AS DECIMAL(20,2)) AS option_avg_30, CAST(coalesce(peak.v, 0) AS BIGINT) AS option_peak
FROM months LEFT JOIN prevc USING (m) LEFT JOIN avg30 USING (m) LEFT JOIN peak USING (m)
