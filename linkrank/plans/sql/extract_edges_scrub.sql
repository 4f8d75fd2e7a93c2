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
)
SELECT file_name, line_no, src, dst FROM edges
