WITH delivered AS (
    SELECT file_name, count(DISTINCT line_no) AS got, max(line_no) AS max_line_no
    FROM link_lines GROUP BY file_name
),
files AS (SELECT file_name FROM dump_manifest UNION SELECT file_name FROM delivered)
SELECT f.file_name, m.expected_lines::BIGINT AS expected_lines,
       coalesce(d.got, 0)::BIGINT AS delivered_lines, d.max_line_no::BIGINT AS max_line_no,
       CASE WHEN m.file_name IS NULL THEN 'unannounced'
            WHEN coalesce(d.got, 0) = 0 THEN 'missing'
            WHEN m.expected_lines IS NULL THEN 'unknown_count'
            WHEN d.got < m.expected_lines THEN 'truncated'
            WHEN d.got > m.expected_lines THEN 'surplus'
            WHEN d.max_line_no <> d.got THEN 'gapped'
            ELSE 'ok' END AS status
FROM files f LEFT JOIN dump_manifest m USING (file_name) LEFT JOIN delivered d USING (file_name)
