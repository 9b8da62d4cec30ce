-- Three most viewed pages.
WITH ev AS (SELECT DISTINCT * FROM web_events), views AS (
    SELECT page_id, count(*) AS views FROM ev WHERE event_type = 1 AND page_id IS NOT NULL
    GROUP BY page_id
), ranked AS (SELECT *, row_number() OVER (ORDER BY views DESC, page_id) AS page_rank FROM views)
SELECT CAST(page_rank AS INTEGER) AS page_rank, r.page_id, p.page_name, views
FROM ranked r LEFT JOIN site_pages p ON p.page_id = r.page_id
WHERE page_rank <= 3
