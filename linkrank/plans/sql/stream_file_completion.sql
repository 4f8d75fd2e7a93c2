WITH firsts AS (
    SELECT file_name, line_no, min(loaded_at) AS t FROM link_lines GROUP BY file_name, line_no
),
ordered AS (
    SELECT file_name, t, row_number() OVER (PARTITION BY file_name ORDER BY t) AS k FROM firsts
)
SELECT m.file_name, m.expected_lines::BIGINT AS expected_lines, o.t AS completed_at
FROM dump_manifest m LEFT JOIN ordered o ON o.file_name = m.file_name AND o.k = m.expected_lines
