WITH staged AS {{local_readings}}
SELECT * FROM {{facts_of_staged}}
