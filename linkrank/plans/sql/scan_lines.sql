SELECT line_id, file_name, line_no, value FROM link_lines
