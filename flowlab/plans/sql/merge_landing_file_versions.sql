-- Lines of each landing file's newest version.
SELECT file_path, line_no, file_mtime, line FROM landing_lines
QUALIFY file_mtime = max(file_mtime) OVER (PARTITION BY file_path)
