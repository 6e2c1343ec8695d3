WITH spellings AS (
    SELECT locality, trim(lower(strip_accents(locality)), ' ') AS folded_name, count(*) AS stations
    FROM raw_locations
    GROUP BY locality
)
SELECT *, first(locality) OVER (PARTITION BY folded_name ORDER BY stations DESC, locality)
    AS preferred_name
FROM spellings
WHERE folded_name <> ''
QUALIFY count(*) OVER (PARTITION BY folded_name) > 1
