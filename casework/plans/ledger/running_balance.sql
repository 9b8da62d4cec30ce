-- Balance after each transaction day, shown on every transaction.
WITH rb AS (
    SELECT customer_id, txn_date, txn_type, txn_amount,
           CAST(sum(CASE WHEN txn_type = 'deposit' THEN txn_amount WHEN txn_type IN ('purchase', 'withdrawal') THEN -txn_amount ELSE 0 END) OVER (PARTITION BY customer_id ORDER BY txn_date RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
           AS running_balance
    FROM ledger_txns
) SELECT * FROM rb
