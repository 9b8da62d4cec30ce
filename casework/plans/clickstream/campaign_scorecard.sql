-- Visits, impression reach, click-through and purchase rate per campaign.
WITH ev AS (SELECT DISTINCT * FROM web_events), camp AS (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY start_date DESC, campaign_id) AS rn
    FROM (SELECT campaign_id, campaign_name, start_date,
                 unnest(generate_series(CAST(start_date AS DATE), CAST(end_date AS DATE), INTERVAL 1 DAY)) AS d
          FROM ad_campaigns)
), v AS (
    SELECT visit_id, arg_min(cookie_id, (sequence_number, event_time, cookie_id)) AS cookie_id,
           min(event_time) AS visit_start_time,
           count(*) FILTER (WHERE event_type = 1) AS page_views,
           count(*) FILTER (WHERE event_type = 2) AS cart_adds,
           max(CASE WHEN event_type = 3 THEN 1 ELSE 0 END) AS purchase,
           count(*) FILTER (WHERE event_type = 4) AS impressions,
           count(*) FILTER (WHERE event_type = 5) AS clicks
    FROM ev GROUP BY visit_id
), carts AS (
    SELECT visit_id, string_agg(p.page_name, ', ' ORDER BY sequence_number, event_time) AS cart_products
    FROM ev JOIN site_pages p ON p.page_id = ev.page_id
    WHERE event_type = 2 AND p.page_name IS NOT NULL GROUP BY visit_id
), users AS (SELECT cookie_id, min(user_id) AS user_id FROM web_visitors GROUP BY cookie_id),
visits AS (
    SELECT v.visit_id, u.user_id, v.visit_start_time, v.page_views, v.cart_adds,
           CAST(v.purchase AS INTEGER) AS purchase, c.campaign_name, v.impressions, v.clicks,
           k.cart_products
    FROM v LEFT JOIN users u ON u.cookie_id = v.cookie_id
    LEFT JOIN carts k ON k.visit_id = v.visit_id
    LEFT JOIN camp c ON c.rn = 1 AND CAST(c.d AS DATE) = CAST(v.visit_start_time AS DATE)
), a AS (
    SELECT campaign_name, count(*) AS visits, count(*) FILTER (WHERE impressions > 0) AS iv,
           count(*) FILTER (WHERE clicks > 0) AS cv, sum(purchase) AS p
    FROM visits WHERE campaign_name IS NOT NULL GROUP BY campaign_name
)
SELECT campaign_name, visits, iv AS impression_visits,
       CASE WHEN iv > 0 THEN CAST(((2 * cv * 10000 + iv) // (2 * iv)) / 100.0 AS DECIMAL(7,2)) END AS ctr_pct,
       CAST(((2 * p * 10000 + visits) // (2 * visits)) / 100.0 AS DECIMAL(5,2)) AS purchase_pct
FROM a
