WITH best AS (
    SELECT page AS id, max(rank) AS rank FROM page_ranks
    WHERE snapshot = '2026-03-run' AND rank IS NOT NULL GROUP BY page
)
SELECT id, rank FROM best ORDER BY rank DESC, id ASC LIMIT 10
