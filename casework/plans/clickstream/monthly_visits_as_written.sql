-- Distinct visits over the number of months with events.
WITH t AS (SELECT count(DISTINCT visit_id) AS v, count(DISTINCT date_trunc('month', event_time)) AS m FROM web_events)
SELECT v AS visits, m AS months, CAST(((2 * v * 100 + m) // (2 * m)) / 100.0 AS DECIMAL(18,2)) AS avg_visits FROM t
