WITH latest AS (
    SELECT * FROM link_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, line_id DESC) = 1
),
stripped AS (
    SELECT file_name, line_no, string_split(value, ' ') AS t FROM latest
),
edges AS (
    SELECT file_name, line_no, trim(t[1], '<>') AS src, trim(t[3], '<>') AS dst
    FROM stripped WHERE len(t) >= 3
)
SELECT file_name, line_no, src, dst FROM edges
