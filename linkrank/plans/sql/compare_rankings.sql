WITH a AS (SELECT page AS id, max(rank) AS rank FROM page_ranks WHERE snapshot = '2026-02-run' GROUP BY page),
b AS (SELECT page AS id, max(rank) AS rank FROM page_ranks WHERE snapshot = '2026-03-run' GROUP BY page)
SELECT coalesce(a.id, b.id) AS id, a.rank AS rank_a, b.rank AS rank_b, abs(a.rank - b.rank) AS abs_diff,
       coalesce(abs(a.rank - b.rank) <= 1e-6, false) AS agrees
FROM a FULL OUTER JOIN b ON a.id = b.id
