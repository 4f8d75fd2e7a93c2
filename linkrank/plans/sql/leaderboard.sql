WITH best AS (
    SELECT snapshot, page AS id, max(rank) AS rank FROM page_ranks
    WHERE rank IS NOT NULL GROUP BY snapshot, page
)
SELECT snapshot, position, id, rank FROM (
    SELECT snapshot, (row_number() OVER (PARTITION BY snapshot ORDER BY rank DESC, id ASC))::INTEGER AS position, id, rank
    FROM best
) WHERE position <= 10
