SELECT path, line_no, string_split(line, '|') AS fields, CAST(len(string_split(line, '|')) AS INTEGER) AS field_count
FROM log_lines
