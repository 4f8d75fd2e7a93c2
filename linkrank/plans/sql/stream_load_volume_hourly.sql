WITH flagged AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at ASC, line_id ASC) > 1 AS again
    FROM link_lines
)
SELECT time_bucket(INTERVAL 1 HOUR, loaded_at::TIMESTAMP) AS window_start, count(*)::BIGINT AS lines,
       count(DISTINCT file_name)::BIGINT AS files, count(*) FILTER (WHERE again)::BIGINT AS redelivered
FROM flagged GROUP BY ALL
