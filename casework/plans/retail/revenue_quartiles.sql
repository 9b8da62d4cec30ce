-- Continuous quartiles of net revenue per transaction.
WITH lines AS (
    SELECT *, qty * price AS gross,
           qty * price * coalesce(discount, 0) * 0.01 AS discount_amount,
           qty * price - qty * price * coalesce(discount, 0) * 0.01 AS net
    FROM basket_lines
), per_txn AS (SELECT txn_id, CAST(sum(net) AS DOUBLE) AS net FROM lines GROUP BY txn_id)
SELECT quantile_cont(net, 0.25) AS p25, quantile_cont(net, 0.5) AS p50,
       quantile_cont(net, 0.75) AS p75
FROM per_txn
