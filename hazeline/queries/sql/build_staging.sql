SELECT DISTINCT * EXCLUDE (ingested_at, place) FROM {{valid_copies}} WHERE place = 1
