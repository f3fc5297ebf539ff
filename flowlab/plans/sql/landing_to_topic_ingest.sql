-- Every landing line as a topic value, one trailing carriage return removed.
SELECT file_path, file_mtime, line_no,
       CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS value
FROM landing_lines
