WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
),
verts AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
)
SELECT id, 1.0::DOUBLE AS rank FROM verts
