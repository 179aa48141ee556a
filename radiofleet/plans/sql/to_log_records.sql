WITH frames AS (
    SELECT 'up' AS direction, seq AS record_id, network_id, ts, payload, device_id AS source_device_id,
           spreading_factor, rssi, snr
    FROM valid_frames
    UNION ALL BY NAME
    SELECT DISTINCT 'down' AS direction, downlink_id AS record_id, network_id, ts, payload,
           'SERVER' AS source_device_id, device_id AS target_device_id, session_id
    FROM downlink_frames
    WHERE octet_length(payload) > 0
)
SELECT direction, record_id, network_id,
       date_trunc('millisecond', timezone('UTC', ts) - INTERVAL 3 HOUR) AS logged_at,
       CASE hex(payload)[:2] WHEN '01' THEN 'KEEPALIVE' WHEN '02' THEN 'DISCOVER' WHEN '03' THEN 'COMMAND'
                             WHEN '04' THEN 'ACK' WHEN '80' THEN 'ROSTER'
                             ELSE 'UNKNOWN_' || CAST('0x' || hex(payload)[:2] AS INT) END AS message_type,
       source_device_id, nullif(target_device_id, '') AS target_device_id,
       nullif(spreading_factor, '') AS spreading_factor, nullif(rssi, 0) AS rssi, nullif(snr, 0) AS snr,
       nullif(session_id, '') AS session_id, CAST(octet_length(payload) AS INT) AS payload_size_bytes,
       epoch_us(ts) / 1000000 AS server_timestamp
FROM frames
