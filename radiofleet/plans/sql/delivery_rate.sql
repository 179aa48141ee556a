SELECT network_id, count(*) FILTER (message_type = 'COMMAND') AS command_rows,
       count(*) FILTER (message_type = 'COMMAND' AND from_device) AS device_commands,
       count(*) FILTER (message_type = 'ACK') AS acks,
       coalesce(100 * acks / nullif(command_rows, 0), 0) AS rate_pct,
       coalesce(100 * acks / nullif(device_commands, 0), 0) AS corrected_rate_pct
FROM log_rows
GROUP BY ROLLUP (network_id)
