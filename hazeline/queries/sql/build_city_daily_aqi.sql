WITH staged AS {{build_staging}}
SELECT * FROM {{facts_of_staged}}
