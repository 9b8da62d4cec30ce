-- Share of transactions by member flag.
WITH per_txn AS (SELECT txn_id, bool_or(member) AS member FROM basket_lines GROUP BY txn_id),
     per_member AS (SELECT member, count(*) AS n FROM per_txn GROUP BY member),
     total AS (SELECT count(*) AS t FROM per_txn)
SELECT member, n AS transactions,
       CAST(((2 * n * 1000 + t) // (2 * t)) / 10.0 AS DECIMAL(4,1)) AS pct
FROM per_member, total
