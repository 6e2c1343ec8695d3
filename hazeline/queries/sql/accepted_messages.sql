-- The consumer's rows, but for the time of processing.
SELECT * EXCLUDE (msg_key, msg_value, appended_at, reason)
FROM {{decoded_messages}}
WHERE reason IS NULL
