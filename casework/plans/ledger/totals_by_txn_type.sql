-- Customer-days, rows and amount per transaction type.
SELECT txn_type, count(DISTINCT (customer_id, txn_date)) AS customer_days, count(*) AS txns,
       CAST(sum(txn_amount) AS BIGINT) AS total_amount
FROM ledger_txns GROUP BY txn_type
