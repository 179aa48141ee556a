SELECT seq, network_id, ts, device_id,
       ['KEEPALIVE', 'DISCOVER', 'COMMAND', 'ACK'][CAST(payload_hex[:2] AS INT)] AS message_type,
       payload_hex,
       CAST(length(payload_hex) // 2 AS INT) AS payload_size_bytes,
       CASE WHEN payload_hex LIKE '03____%' THEN CAST('0x' || payload_hex[3:6] AS INT) END AS target_address,
       rssi, snr, spreading_factor
FROM checked_records
WHERE reason IS NULL
