-- Each file counts as the last night that had it in its window loaded it.
WITH loaded AS (
    SELECT * EXCLUDE (file_path, line_no, line_text, reason),
        CASE right(file_path, 15)
            WHEN '20250308.csv.gz' THEN TIMESTAMPTZ '2025-03-16 12:00:00Z'
            WHEN '20250309.csv.gz' THEN TIMESTAMPTZ '2025-03-17 12:00:00Z'
            ELSE TIMESTAMPTZ '2025-03-18 12:00:00Z'
        END AS ingested_at,
        file_path
    FROM {{archive_lines}}
    WHERE reason IS NULL AND right(file_path, 15) BETWEEN '20250308.csv.gz' AND '20250317.csv.gz'
)
SELECT * FROM loaded
UNION ALL
SELECT *, NULL FROM raw_measurements ANTI JOIN loaded USING (location_id, sensors_id, datetime)
