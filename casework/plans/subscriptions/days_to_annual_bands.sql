-- Days to the annual plan in 30-day bands.
WITH days AS (
    SELECT customer_id, min(start_date) FILTER (WHERE plan_id = 3) - min(start_date) AS days
    FROM plan_changes GROUP BY customer_id HAVING min(start_date) FILTER (WHERE plan_id = 3) IS NOT NULL
), b AS (SELECT *, CAST(greatest(1, ceil(days / 30)) AS INTEGER) AS band FROM days)
SELECT band, CASE WHEN band = 1 THEN '0-30' ELSE CAST((band - 1) * 30 + 1 AS VARCHAR) || '-' || CAST(band * 30 AS VARCHAR) END AS band_label,
       count(*) AS customers,
       CAST(((2 * sum(days) * 100 + count(*)) // (2 * count(*))) / 100.0 AS DECIMAL(10,2)) AS avg_days
FROM b GROUP BY band
