-- The last entry of each station in the new fetch.
SELECT * EXCLUDE (page_no, entry_no)
FROM {{station_entries}}
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY page_no DESC, entry_no DESC) = 1
