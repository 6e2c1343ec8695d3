WITH raw_locations AS {{current_stations}},
reloaded AS {{reload_recent_measurements}},
looked_up AS {{load_sensors}},
raw_measurements AS (FROM reloaded),
sensors AS (FROM looked_up),
staged AS {{build_staging_with_stream}}
SELECT * FROM {{facts_of_staged}}
