WITH a AS (SELECT page AS id, max(rank) AS rank FROM page_ranks WHERE snapshot = '2026-02-run' AND rank IS NOT NULL GROUP BY page),
b AS (SELECT page AS id, max(rank) AS rank FROM page_ranks WHERE snapshot = '2026-03-run' AND rank IS NOT NULL GROUP BY page),
moves AS (SELECT a.id, a.rank AS rank_old, b.rank AS rank_new, b.rank - a.rank AS change FROM a JOIN b ON a.id = b.id)
SELECT (row_number() OVER (ORDER BY abs(change) DESC, id ASC))::INTEGER AS position, id, rank_old, rank_new, change
FROM moves ORDER BY abs(change) DESC, id ASC LIMIT 10
