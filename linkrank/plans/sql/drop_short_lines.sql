SELECT line_id, value FROM link_lines WHERE len(string_split(value, ' ')) >= 3
