SELECT DISTINCT seq, network_id, device_id,
       CAST('0x' || hex(payload)[:2] AS INT) AS type_code,
       CASE type_code WHEN 1 THEN 'KEEPALIVE' WHEN 2 THEN 'DISCOVER' WHEN 3 THEN 'COMMAND' WHEN 4 THEN 'ACK'
                      WHEN 128 THEN 'ROSTER' ELSE 'UNKNOWN_' || type_code END AS message_type,
       CAST(octet_length(payload) AS INT) AS payload_size_bytes,
       CASE WHEN hex(payload) LIKE '03____%' THEN CAST('0x' || hex(payload)[3:6] AS INT) END AS target_address,
       CASE WHEN hex(payload) LIKE '03____%' THEN hex(payload)[7:] END AS body_hex
FROM uplink_frames
WHERE octet_length(payload) > 0
