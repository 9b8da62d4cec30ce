-- Sales 4 and 12 weeks before and after 2020-06-15.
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
), n(weeks) AS (VALUES (4), (12)),
x AS (
    SELECT weeks,
           coalesce(sum(sales) FILTER (WHERE week_date >= DATE '2020-06-15' - 7 * weeks AND week_date < DATE '2020-06-15'), 0) AS b,
           coalesce(sum(sales) FILTER (WHERE week_date >= DATE '2020-06-15' AND week_date < DATE '2020-06-15' + 7 * weeks), 0) AS a
    FROM n, clean GROUP BY weeks
)
SELECT CAST(weeks AS INTEGER) AS weeks, CAST(b AS BIGINT) AS before_sales, CAST(a AS BIGINT) AS after_sales,
       CAST(a - b AS BIGINT) AS change, CASE WHEN b <> 0 THEN CAST(sign(a - b) * sign(b) * ((2 * abs(a - b) * 10000 + abs(b)) // (2 * abs(b))) / 100.0 AS DECIMAL(10,2)) END AS pct
FROM x
