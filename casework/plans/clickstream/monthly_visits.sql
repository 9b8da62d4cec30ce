-- Visits per calendar month of their first event.
WITH v AS (SELECT visit_id, min(event_time) AS t0 FROM web_events GROUP BY visit_id)
SELECT CAST(date_trunc('month', t0) AS DATE) AS month_start, count(*) AS visits
FROM v GROUP BY 1
