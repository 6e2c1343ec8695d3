SELECT * EXCLUDE (file_path, line_no, line_text, reason) FROM {{archive_lines}} WHERE reason IS NULL
