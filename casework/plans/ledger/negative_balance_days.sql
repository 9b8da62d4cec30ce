-- Days with a balance and days ending negative, per customer and month, from a full day series.
WITH dn AS (SELECT customer_id, txn_date AS d, sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) AS net FROM ledger_txns GROUP BY ALL),
le AS (SELECT CAST(last_day(max(txn_date)) AS DATE) AS e, CAST(date_trunc('month', min(txn_date)) AS DATE) AS f FROM ledger_txns),
days AS (
    SELECT customer_id, CAST(unnest(generate_series(min(d), (SELECT e FROM le), INTERVAL 1 DAY)) AS DATE) AS d
    FROM dn GROUP BY customer_id
), bal AS (
    SELECT days.customer_id, days.d, sum(coalesce(dn.net, 0)) OVER (PARTITION BY days.customer_id ORDER BY days.d) AS b,
           min(days.d) OVER (PARTITION BY days.customer_id) AS first_day
    FROM days LEFT JOIN dn USING (customer_id, d))
SELECT customer_id, CAST(date_trunc('month', d) AS DATE) AS month_start, CAST(count(*) AS INTEGER) AS days,
       CAST(count(*) FILTER (WHERE b < 0) AS INTEGER) AS negative_days
FROM bal GROUP BY ALL
