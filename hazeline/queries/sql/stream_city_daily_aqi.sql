WITH staged AS {{stream_upsert_staging}}
SELECT * FROM {{facts_of_staged}}
