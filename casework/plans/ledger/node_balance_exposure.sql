-- Closing balances summed on the node that each customer is on at the month end.
WITH pm AS (SELECT customer_id, date_trunc('month', txn_date) AS m, sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) AS net FROM ledger_txns GROUP BY ALL),
le AS (SELECT date_trunc('month', max(txn_date)) AS lm FROM ledger_txns),
sp AS (SELECT customer_id, unnest(generate_series(min(m), (SELECT lm FROM le), INTERVAL 1 MONTH)) AS m FROM pm GROUP BY 1),
b AS (
    SELECT sp.customer_id, CAST(last_day(sp.m) AS DATE) AS month_end,
           sum(coalesce(pm.net, 0)) OVER (PARTITION BY sp.customer_id ORDER BY sp.m) AS balance
    FROM sp LEFT JOIN pm USING (customer_id, m)
), placed AS (
    SELECT b.*, s.region_id, s.node_id,
           row_number() OVER (PARTITION BY b.customer_id, b.month_end ORDER BY s.start_date DESC NULLS LAST, s.region_id, s.node_id) AS k
    FROM b LEFT JOIN node_stays s ON s.customer_id = b.customer_id AND b.month_end BETWEEN s.start_date AND s.end_date
)
SELECT month_end, region_id, node_id, count(*) AS customers, CAST(sum(balance) AS BIGINT) AS balance,
       CAST(sum(greatest(balance, 0)) AS BIGINT) AS held
FROM placed WHERE k = 1 GROUP BY ALL
