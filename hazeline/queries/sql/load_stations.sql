SELECT * EXCLUDE (page_no, entry_no) FROM {{station_entries}}
