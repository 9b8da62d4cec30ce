-- Mean net revenue per transaction by member flag.
WITH lines AS (
    SELECT *, qty * price AS gross,
           qty * price * coalesce(discount, 0) * 0.01 AS discount_amount,
           qty * price - qty * price * coalesce(discount, 0) * 0.01 AS net
    FROM basket_lines
), per_txn AS (
    SELECT txn_id, bool_or(member) AS member, sum(net) AS net FROM lines GROUP BY txn_id
), per_member AS (
    SELECT member, count(*) AS n, CAST(sum(net) * 10000 AS HUGEINT) AS s FROM per_txn GROUP BY member
)
SELECT member, n AS transactions,
       CAST(sign(s) * ((2 * abs(s) * 100 + n * 10000) // (2 * n * 10000)) / 100.0 AS DECIMAL(18,2)) AS avg_net
FROM per_member
