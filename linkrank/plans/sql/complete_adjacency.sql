WITH edges AS (
    SELECT src, dst FROM link_edges
    WHERE length(src) > 0 AND length(dst) > 0
),
verts AS (
    SELECT src AS id FROM edges UNION SELECT dst FROM edges
),
lists AS (SELECT src, list_sort(list(DISTINCT dst)) AS targets FROM edges GROUP BY src)
SELECT v.id, coalesce(l.targets, []::VARCHAR[]) AS targets FROM verts v LEFT JOIN lists l ON v.id = l.src
