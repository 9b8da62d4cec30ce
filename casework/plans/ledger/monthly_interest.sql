-- Monthly simple and daily-compounded interest at 6 percent a year, by explicit day recursion.
WITH RECURSIVE dn AS (SELECT customer_id, txn_date AS d, sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) AS net FROM ledger_txns GROUP BY ALL),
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
num AS (SELECT customer_id, d, greatest(b, 0) AS pb, row_number() OVER (PARTITION BY customer_id ORDER BY d) AS t FROM bal),
acc(customer_id, t, d, i) AS (
    SELECT customer_id, t, d, (0.06 / 365) * pb FROM num WHERE t = 1
    UNION ALL
    SELECT n.customer_id, n.t, n.d, (1 + 0.06 / 365) * a.i + (0.06 / 365) * n.pb
    FROM acc a JOIN num n ON n.customer_id = a.customer_id AND n.t = a.t + 1
), cm AS (
    SELECT n.customer_id, CAST(date_trunc('month', n.d) AS DATE) AS m,
           round(sum((0.06 / 365) * n.pb), 2) AS simple,
           max(a.i) FILTER (WHERE n.d = last_day(n.d)) AS i_end
    FROM num n JOIN acc a ON a.customer_id = n.customer_id AND a.t = n.t GROUP BY ALL
), cm2 AS (
    SELECT *, round(i_end - coalesce(lag(i_end) OVER (PARTITION BY customer_id ORDER BY m), 0), 2) AS compound FROM cm
)
SELECT months.m AS month_start, round(coalesce(sum(simple), 0), 2) AS simple_interest,
       round(coalesce(sum(compound), 0), 2) AS compound_interest
FROM months LEFT JOIN cm2 USING (m) GROUP BY months.m
