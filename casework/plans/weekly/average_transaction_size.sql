-- Sales per transaction by year and platform.
WITH c0 AS (
    SELECT *, try_strptime(trim(week_date), '%d/%m/%y') AS wd0,
           CASE WHEN segment IS NULL OR lower(trim(segment)) = 'null' THEN 'unknown' ELSE trim(segment) END AS seg
    FROM mart_weekly
), clean AS (
    SELECT CAST(make_date(2000 + CAST(split_part(trim(week_date), '/', 3) AS INTEGER), month(wd0), day(wd0)) AS DATE) AS week_date,
           CAST(1 + (dayofyear(wd0) - 1) // 7 AS INTEGER) AS week_number,
           CAST(month(wd0) AS INTEGER) AS month_number,
           CAST(2000 + CAST(split_part(trim(week_date), '/', 3) AS INTEGER) AS INTEGER) AS calendar_year,
           region, platform, seg AS segment,
           CASE right(seg, 1) WHEN '1' THEN 'Young Adults' WHEN '2' THEN 'Middle Aged' WHEN '3' THEN 'Retirees' WHEN '4' THEN 'Retirees' ELSE 'unknown' END AS age_band,
           CASE left(seg, 1) WHEN 'C' THEN 'Couples' WHEN 'F' THEN 'Families' ELSE 'unknown' END AS demographic,
           customer_type, transactions, sales,
           CASE WHEN transactions <> 0 THEN CAST(sign(sales) * ((2 * abs(sales) * 100 + transactions) // (2 * transactions)) / 100.0 AS DECIMAL(18,2)) END AS avg_transaction
    FROM c0 WHERE wd0 IS NOT NULL
), p AS (SELECT calendar_year, platform, sum(sales) AS s, sum(transactions) AS t FROM clean GROUP BY ALL)
SELECT calendar_year, platform,
       CASE WHEN t <> 0 THEN CAST(sign(s) * ((2 * abs(s) * 100 + t) // (2 * t)) / 100.0 AS DECIMAL(18,2)) END AS avg_transaction
FROM p
