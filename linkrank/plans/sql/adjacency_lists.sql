WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
)
SELECT src, list_sort(list(DISTINCT dst)) AS targets FROM edges GROUP BY src
