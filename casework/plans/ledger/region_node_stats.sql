-- Distinct nodes and customers per region, and distinct nodes overall.
SELECT region_id, count(DISTINCT node_id) AS nodes, count(DISTINCT customer_id) AS customers,
       (SELECT count(DISTINCT node_id) FROM node_stays) AS all_nodes
FROM node_stays GROUP BY region_id
