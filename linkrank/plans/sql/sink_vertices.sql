WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
)
SELECT dst AS id, count(*)::BIGINT AS in_links FROM edges
WHERE dst NOT IN (SELECT src FROM edges) GROUP BY dst
