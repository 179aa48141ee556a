SELECT network_id, device_id, ts AS last_seen, seq AS last_seq, message_type AS last_type,
       max(ts) OVER network AS as_of, max(us) OVER network - us < 300000000 AS active
FROM valid_frames
WINDOW network AS (PARTITION BY network_id)
QUALIFY turn = max(turn) OVER (PARTITION BY network_id, device_id)
