SELECT * FROM {{withdraw_raw_days}}
UNION ALL
SELECT * EXCLUDE (file_path, line_no, line_text, reason), TIMESTAMPTZ '2025-03-17 12:00:00Z'
FROM {{archive_lines}}
WHERE reason IS NULL AND right(file_path, 15) BETWEEN '20250309.csv.gz' AND '20250316.csv.gz'
