-- Each frame that the server accepts, once, numbered by its turn in its network.
SELECT *,
       epoch_us(ts) AS us,
       CAST(timezone('UTC', ts) AS DATE) AS day,
       row_number() OVER (PARTITION BY network_id ORDER BY ts, seq) AS turn,
       ['KEEPALIVE', 'DISCOVER', 'COMMAND', 'ACK'][CAST(hex(payload)[:2] AS INT)] AS message_type,
       CASE WHEN regexp_full_match(device_id, '(?s)eui-.*[0-9A-Fa-f]{4}')
            THEN CAST('0x' || right(device_id, 4) AS INT) END AS address,
       CASE WHEN hex(payload) LIKE '03____%' THEN CAST('0x' || hex(payload)[3:6] AS INT) END AS target_address
FROM (SELECT DISTINCT * FROM uplink_frames)
WHERE device_id <> '' AND hex(payload)[:2] IN ('01', '02', '03', '04')
