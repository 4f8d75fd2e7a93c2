SELECT reason, count(*)::BIGINT AS rows FROM (
    SELECT CASE WHEN src IS NULL THEN 'null_src'
                WHEN dst IS NULL THEN 'null_dst'
                WHEN length(src) = 0 THEN 'empty_src'
                WHEN length(dst) = 0 THEN 'empty_dst'
                WHEN src <> trim(src, ' ') OR dst <> trim(dst, ' ') THEN 'padded'
                ELSE 'ok' END AS reason
    FROM link_edges
) GROUP BY reason
