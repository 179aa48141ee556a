SELECT seq AS discover_seq, network_id, device_id, device_id || '_' || us // 1000 AS session_id, ts AS opened_at
FROM valid_frames
WHERE message_type = 'DISCOVER'
