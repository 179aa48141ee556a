SELECT command.seq, command.network_id, command.device_id, command.target_address,
       arg_min(holder.device_id, holder.registered) AS target_device_id,
       count(holder.device_id) > 0 AS success,
       arg_min(command.us - holder.us, holder.registered) // 1000 AS target_silent_ms
FROM (SELECT * FROM registered_frames WHERE message_type = 'COMMAND') AS command
LEFT JOIN registered_frames AS holder
       ON holder.network_id = command.network_id AND holder.address = command.target_address
      AND holder.turn <= command.turn AND coalesce(holder.next_turn, 9223372036854775807) > command.turn
      AND holder.us + 300000000 > coalesce(command.sweep_us, -9223372036854775807)
GROUP BY command.seq, command.network_id, command.device_id, command.target_address
