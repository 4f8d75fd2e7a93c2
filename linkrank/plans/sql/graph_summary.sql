WITH latest AS (
    SELECT * FROM link_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, line_id DESC) = 1
),
scrubbed AS (
    SELECT file_name, line_no,
           replace(replace(string_split(value, ' ')[1], '<', ''), '>', '') AS src,
           replace(replace(string_split(value, ' ')[3], '<', ''), '>', '') AS dst
    FROM latest
),
edges AS (
    SELECT file_name, line_no, src, dst FROM scrubbed
    WHERE length(src) > 0 AND length(dst) > 0
),
verts AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
indeg AS (SELECT dst, count(*) AS c FROM edges GROUP BY dst)
SELECT (SELECT count(*) FROM edges)::BIGINT AS edges,
       (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM edges))::BIGINT AS distinct_edges,
       (SELECT count(*) FROM verts)::BIGINT AS n,
       (SELECT count(*) FROM verts WHERE id NOT IN (SELECT src FROM edges))::BIGINT AS sinks,
       (SELECT count(*) FROM verts WHERE id NOT IN (SELECT dst FROM edges))::BIGINT AS no_in_links,
       (SELECT count(*) FROM edges WHERE src = dst)::BIGINT AS self_loop_rows,
       (SELECT coalesce(max(c), 0) FROM indeg)::BIGINT AS max_in_degree
