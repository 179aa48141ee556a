SELECT command.log_id, command.run_id, command.target_device_id,
       first(ack.log_id ORDER BY ack.us, ack.log_id) AS ack_log_id, min(ack.us - command.us) AS ack_after_us,
       count(ack.log_id) = 0 AS timed_out
FROM log_rows AS command
LEFT JOIN (SELECT * FROM log_rows WHERE message_type = 'ACK') AS ack
       ON ack.run_id = command.run_id AND ack.source_device_id = command.target_device_id
      AND ack.us > command.us AND ack.us <= command.us + 60000000
WHERE command.message_type = 'COMMAND' AND NOT command.from_device AND command.success
  AND command.target_device_id IS NOT NULL
GROUP BY command.log_id, command.run_id, command.target_device_id
