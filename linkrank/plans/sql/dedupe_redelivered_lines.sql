WITH latest AS (
    SELECT * FROM link_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, line_id DESC) = 1
)
SELECT line_id, file_name, line_no, value, loaded_at FROM latest
