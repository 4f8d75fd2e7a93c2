WITH latest AS (
    SELECT * FROM link_lines
    QUALIFY row_number() OVER (PARTITION BY file_name, line_no ORDER BY loaded_at DESC, line_id DESC) = 1
),
parsed AS (
    SELECT file_name, line_no, value, string_split(value, ' ') AS t,
           replace(replace(string_split(value, ' ')[1], '<', ''), '>', '') AS s1,
           replace(replace(string_split(value, ' ')[3], '<', ''), '>', '') AS s3
    FROM latest
),
classified AS (
    SELECT file_name, line_no, value, t,
           CASE WHEN length(s1) > 0 AND length(s3) > 0 THEN s1 END AS scrub_src,
           CASE WHEN length(s1) > 0 AND length(s3) > 0 THEN s3 END AS scrub_dst,
           CASE WHEN len(t) >= 3 THEN trim(t[1], '<>') END AS strip_src,
           CASE WHEN len(t) >= 3 THEN trim(t[3], '<>') END AS strip_dst,
           CASE WHEN length(s1) > 0 AND length(s3) > 0 THEN NULL
                WHEN len(t) < 3 THEN 'short' ELSE 'empty_id' END AS reason
    FROM parsed
)
SELECT file_name,
       count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE reason IS NULL)::BIGINT AS edges,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS bad,
       count(*) FILTER (WHERE reason = 'short')::BIGINT AS short,
       count(*) FILTER (WHERE reason = 'empty_id')::BIGINT AS empty_id,
       (count(*) FILTER (WHERE reason IS NOT NULL))::DOUBLE / count(*) AS bad_share
FROM classified GROUP BY file_name
