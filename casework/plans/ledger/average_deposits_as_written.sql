-- Customer-days and amount of all types per customer.
WITH t AS (SELECT count(DISTINCT (customer_id, txn_date)) AS d, sum(txn_amount) AS a, count(DISTINCT customer_id) AS c FROM ledger_txns)
SELECT CAST((2 * d + c) // (2 * c) AS BIGINT) AS avg_txn_count, CAST((2 * a + c) // (2 * c) AS BIGINT) AS avg_txn_sum FROM t
