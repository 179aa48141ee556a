SELECT network_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
       count(*) FILTER (message_type = 'KEEPALIVE') AS keepalives,
       count(*) FILTER (message_type = 'DISCOVER') AS discovers,
       count(*) FILTER (message_type = 'COMMAND') AS commands, count(*) FILTER (message_type = 'ACK') AS acks,
       count(DISTINCT device_id) AS devices, CAST(sum(octet_length(payload)) AS BIGINT) AS payload_bytes
FROM valid_frames
GROUP BY network_id, window_start
