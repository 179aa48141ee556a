SELECT log_id, run_id, network_id, logged_at, message_type, source_device_id, target_device_id, session_id,
       payload_size_bytes
FROM message_log
WHERE message_type IN ('COMMAND', 'ROSTER') AND NOT success
