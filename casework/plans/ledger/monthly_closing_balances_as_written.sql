-- Net flow of each active month with equal same-day amounts counted once.
WITH d AS (
    SELECT DISTINCT customer_id, txn_date,
           CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount END AS amt
    FROM ledger_txns
)
SELECT customer_id, strftime(txn_date, '%Y-%m') AS txn_month, CAST(sum(amt) AS BIGINT) AS closing_balance FROM d GROUP BY ALL
