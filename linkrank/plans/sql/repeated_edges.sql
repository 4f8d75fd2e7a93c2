WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
)
SELECT src, dst, count(*)::BIGINT AS copies FROM edges GROUP BY src, dst HAVING count(*) >= 2
