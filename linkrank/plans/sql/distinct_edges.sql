WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
)
SELECT DISTINCT src, dst FROM edges
