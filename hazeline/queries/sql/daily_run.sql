-- The city facts, with the new register and the reloaded readings in place of the landed ones.
WITH raw_locations AS {{current_stations}},
reloaded AS {{reload_recent_measurements}},
raw_measurements AS (FROM reloaded)
SELECT * FROM {{build_city_daily_aqi}}
