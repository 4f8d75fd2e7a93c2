WITH firsts AS (
    SELECT * FROM link_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at ASC, line_id ASC) = 1
),
parsed AS (
    SELECT file_name, line_no, loaded_at,
           replace(replace(string_split(value, ' ')[1], '<', ''), '>', '') AS src,
           replace(replace(string_split(value, ' ')[3], '<', ''), '>', '') AS dst
    FROM firsts
)
SELECT dst AS id, count(*)::BIGINT AS in_links FROM parsed WHERE length(src) > 0 AND length(dst) > 0 GROUP BY dst
