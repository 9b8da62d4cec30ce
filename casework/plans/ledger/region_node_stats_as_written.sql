-- Allocation rows divided by regions.
WITH t AS (SELECT count(node_id) AS r, count(DISTINCT region_id) AS g FROM node_stays)
SELECT r AS rows, g AS regions, CAST((2 * r + g) // (2 * g) AS BIGINT) AS avg_nodes FROM t
