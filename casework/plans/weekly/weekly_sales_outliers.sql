-- Weeks further than two standard deviations from the mean of the 56 days before.
WITH w AS (
    SELECT region, platform, CAST(try_strptime(trim(week_date), '%d/%m/%y') AS DATE) AS week_date, CAST(sum(sales) AS BIGINT) AS sales
    FROM mart_weekly WHERE try_strptime(trim(week_date), '%d/%m/%y') IS NOT NULL GROUP BY ALL
), b AS (
    SELECT w.region, w.platform, w.week_date, w.sales, CAST(count(*) AS INTEGER) AS baseline_weeks, avg(p.sales) AS baseline_mean, stddev_samp(p.sales) AS baseline_stddev
    FROM w JOIN w p ON p.region = w.region AND p.platform = w.platform AND p.week_date BETWEEN w.week_date - 56 AND w.week_date - 1
    GROUP BY ALL
)
SELECT * FROM b WHERE baseline_weeks > 1 AND abs(sales - baseline_mean) > 2 * baseline_stddev
