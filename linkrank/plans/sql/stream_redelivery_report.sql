SELECT file_name, line_no, count(*)::BIGINT AS copies,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT value) = 1 AS same_value
FROM link_lines GROUP BY file_name, line_no HAVING count(*) >= 2
