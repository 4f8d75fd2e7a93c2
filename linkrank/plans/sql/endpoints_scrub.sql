SELECT line_id,
       replace(replace(string_split(value, ' ')[1], '<', ''), '>', '') AS src,
       replace(replace(string_split(value, ' ')[3], '<', ''), '>', '') AS dst
FROM link_lines
