-- View-to-cart and cart-to-purchase conversion of (visit, product) pairs.
WITH pairs AS (
    SELECT e.visit_id, p.product_id,
           max(CASE WHEN e.event_type = 1 THEN 1 ELSE 0 END) AS viewed,
           max(CASE WHEN e.event_type = 2 THEN 1 ELSE 0 END) AS carted
    FROM web_events e JOIN site_pages p ON p.page_id = e.page_id
    WHERE p.product_id IS NOT NULL AND e.event_type IN (1, 2)
    GROUP BY ALL
), bought AS (SELECT DISTINCT visit_id FROM web_events WHERE event_type = 3),
t AS (
    SELECT count(*) FILTER (WHERE viewed = 1) AS v,
           count(*) FILTER (WHERE viewed = 1 AND carted = 1) AS c,
           count(*) FILTER (WHERE viewed = 1 AND carted = 1 AND b.visit_id IS NOT NULL) AS p
    FROM pairs LEFT JOIN bought b ON b.visit_id = pairs.visit_id
)
SELECT v AS viewed_pairs, c AS carted_pairs, p AS purchased_pairs,
       CASE WHEN v > 0 THEN CAST(((2 * c * 10000 + v) // (2 * v)) / 100.0 AS DECIMAL(5,2)) END AS view_to_cart_pct,
       CASE WHEN c > 0 THEN CAST(((2 * p * 10000 + c) // (2 * c)) / 100.0 AS DECIMAL(5,2)) END AS cart_to_purchase_pct
FROM t
