SELECT line_id,
       trim(string_split(value, ' ')[1], '<>') AS src,
       trim(string_split(value, ' ')[3], '<>') AS dst
FROM link_lines
