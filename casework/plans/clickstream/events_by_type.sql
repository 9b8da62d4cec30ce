-- Distinct events per type with its name.
WITH ev AS (SELECT DISTINCT * FROM web_events)
SELECT event_type,
       CASE event_type WHEN 1 THEN 'Page View' WHEN 2 THEN 'Add to Cart' WHEN 3 THEN 'Purchase'
            WHEN 4 THEN 'Ad Impression' WHEN 5 THEN 'Ad Click' END AS event_name,
       count(*) AS events
FROM ev GROUP BY event_type
