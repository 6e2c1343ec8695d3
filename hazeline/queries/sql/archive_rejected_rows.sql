SELECT file_path, line_no, reason, line_text FROM {{archive_lines}} WHERE reason IS NOT NULL
