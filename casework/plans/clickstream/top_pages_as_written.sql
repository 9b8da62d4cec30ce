-- Three pages with the most stored events.
WITH c AS (SELECT page_id, count(*) AS events FROM web_events GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY events DESC, page_id NULLS LAST) AS page_rank FROM c)
SELECT CAST(page_rank AS INTEGER) AS page_rank, page_id, events FROM r WHERE page_rank <= 3
