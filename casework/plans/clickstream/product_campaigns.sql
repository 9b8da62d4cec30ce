-- Product page views and cart adds attributed to the campaign covering product and day.
WITH ev AS (SELECT DISTINCT * FROM web_events), camp AS (
    SELECT campaign_id, CAST(split_part(replace(products, ' ', ''), '-', 1) AS INTEGER) AS lo,
           CAST(split_part(replace(products, ' ', ''), '-', 2) AS INTEGER) AS hi,
           CAST(start_date AS DATE) AS s, CAST(end_date AS DATE) AS e, start_date
    FROM ad_campaigns
), hits AS (
    SELECT ev.*, p.product_id, c.campaign_id,
           row_number() OVER (PARTITION BY ev.visit_id, ev.cookie_id, ev.page_id, ev.event_type,
                                           ev.sequence_number, ev.event_time
                              ORDER BY c.start_date DESC, c.campaign_id) AS rn
    FROM ev JOIN site_pages p ON p.page_id = ev.page_id
    JOIN camp c ON p.product_id BETWEEN c.lo AND c.hi
               AND CAST(ev.event_time AS DATE) BETWEEN c.s AND c.e
    WHERE p.product_id IS NOT NULL AND ev.event_type IN (1, 2)
)
SELECT campaign_id, product_id, count(*) FILTER (WHERE event_type = 1) AS views,
       count(*) FILTER (WHERE event_type = 2) AS cart_adds
FROM hits WHERE rn = 1 GROUP BY ALL
