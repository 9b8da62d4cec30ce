-- Customers per month with several deposits and one purchase or one withdrawal.
WITH p AS (
    SELECT customer_id, CAST(date_trunc('month', txn_date) AS DATE) AS month_start,
           count(*) FILTER (WHERE txn_type = 'deposit') AS dep,
           count(*) FILTER (WHERE txn_type = 'purchase') AS pur,
           count(*) FILTER (WHERE txn_type = 'withdrawal') AS wd
    FROM ledger_txns GROUP BY ALL
)
SELECT month_start, count(*) FILTER (WHERE dep > 1 AND (pur = 1 OR wd = 1)) AS customers FROM p GROUP BY 1
