WITH best AS (
    SELECT snapshot, page AS id, max(rank) AS rank FROM page_ranks WHERE rank IS NOT NULL GROUP BY snapshot, page
),
boards AS (
    SELECT * FROM (
        SELECT snapshot, id, (row_number() OVER (PARTITION BY snapshot ORDER BY rank DESC, id ASC))::INTEGER AS position FROM best
    ) WHERE position <= 10
),
o AS (SELECT id, position FROM boards WHERE snapshot = '2026-02-run'),
n AS (SELECT id, position FROM boards WHERE snapshot = '2026-03-run')
SELECT coalesce(o.id, n.id) AS id, o.position AS position_old, n.position AS position_new,
       (o.position IS NOT NULL AND n.position IS NOT NULL) AS in_both
FROM o FULL OUTER JOIN n ON o.id = n.id
