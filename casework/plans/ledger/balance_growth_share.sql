-- Share of customers whose month-end balance grew by more than 5 percent.
WITH pm AS (SELECT customer_id, date_trunc('month', txn_date) AS m, sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) AS net FROM ledger_txns GROUP BY ALL),
le AS (SELECT date_trunc('month', max(txn_date)) AS lm FROM ledger_txns),
sp AS (SELECT customer_id, unnest(generate_series(min(m), (SELECT lm FROM le), INTERVAL 1 MONTH)) AS m FROM pm GROUP BY 1),
close AS (
    SELECT sp.customer_id, CAST(last_day(sp.m) AS DATE) AS month_end, CAST(coalesce(pm.net, 0) AS BIGINT) AS net_change,
           CAST(sum(coalesce(pm.net, 0)) OVER (PARTITION BY sp.customer_id ORDER BY sp.m) AS BIGINT) AS closing_balance
    FROM sp LEFT JOIN pm USING (customer_id, m)
), g AS (
    SELECT *, lag(closing_balance) OVER (PARTITION BY customer_id ORDER BY month_end) AS prev FROM close
), b AS (
    SELECT month_end, count(*) AS base, count(*) FILTER (WHERE (closing_balance - prev) * 100 > abs(prev) * 5) AS grew
    FROM g WHERE prev IS NOT NULL AND prev <> 0 GROUP BY 1
)
SELECT month_end, base, grew, CAST(((2 * grew * 10000 + base) // (2 * base)) / 100.0 AS DECIMAL(5,2)) AS pct FROM b
