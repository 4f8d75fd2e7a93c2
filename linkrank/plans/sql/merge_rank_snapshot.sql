WITH a AS (SELECT page, max(rank) AS rank FROM page_ranks WHERE snapshot = '2026-02-run' AND rank IS NOT NULL GROUP BY page),
b AS (SELECT page, max(rank) AS rank FROM page_ranks WHERE snapshot = '2026-03-run' AND rank IS NOT NULL GROUP BY page)
SELECT coalesce(b.page, a.page) AS page, coalesce(b.rank, a.rank) AS rank,
       CASE WHEN b.page IS NOT NULL THEN '2026-03-run' ELSE '2026-02-run' END AS snapshot
FROM a FULL OUTER JOIN b ON a.page = b.page
