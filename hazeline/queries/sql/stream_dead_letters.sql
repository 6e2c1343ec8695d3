SELECT msg_partition, msg_offset, msg_key, msg_value, appended_at, reason
FROM {{decoded_messages}}
WHERE reason IS NOT NULL
