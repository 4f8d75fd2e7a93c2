WITH pages AS (
    SELECT snapshot, page, max(rank) AS best FROM page_ranks GROUP BY snapshot, page
),
whole AS (SELECT snapshot, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM page_ranks) GROUP BY snapshot),
base AS (
    SELECT snapshot, count(*) AS rows, count(*) FILTER (WHERE rank IS NULL) AS null_ranks,
           min(rank) AS min_rank, max(computed_at) AS computed_at
    FROM page_ranks GROUP BY snapshot
)
SELECT b.snapshot, b.rows::BIGINT AS rows,
       (SELECT count(*) FROM pages p WHERE p.snapshot = b.snapshot)::BIGINT AS pages,
       (b.rows - w.distinct_rows)::BIGINT AS repeated_rows,
       b.null_ranks::BIGINT AS null_ranks,
       coalesce((SELECT sum(best) FROM pages p WHERE p.snapshot = b.snapshot), 0.0) AS total_rank,
       b.min_rank,
       (SELECT count(*) FROM pages p WHERE p.snapshot = b.snapshot AND p.best < 0.15)::BIGINT AS below_floor,
       b.computed_at
FROM base b JOIN whole w USING (snapshot)
