-- Products that a known user left in a cart after all carts of it that were bought.
WITH e AS (SELECT DISTINCT * FROM web_events),
u AS (SELECT cookie_id, min(user_id) AS user_id FROM web_visitors GROUP BY 1),
a AS (
    SELECT u.user_id, p.product_id, e.event_time, e.visit_id IN (SELECT visit_id FROM web_events WHERE event_type = 3) AS bought
    FROM e JOIN site_pages p USING (page_id) JOIN u USING (cookie_id) WHERE e.event_type = 2 AND p.product_id IS NOT NULL
), l AS (SELECT *, max(event_time) FILTER (WHERE bought) OVER (PARTITION BY user_id, product_id) AS last_bought FROM a)
SELECT user_id, product_id, (SELECT arg_min(page_name, page_id) FROM site_pages p WHERE p.product_id = l.product_id) AS product_name,
       count(*) AS times_left, max(event_time) AS last_left_at
FROM l WHERE NOT bought AND (last_bought IS NULL OR event_time > last_bought) GROUP BY user_id, product_id
