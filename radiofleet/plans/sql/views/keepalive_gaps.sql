-- Each KEEPALIVE with the microseconds since its device's previous one.
SELECT network_id, device_id, us - lag(us) OVER (PARTITION BY network_id, device_id ORDER BY turn) AS gap_us
FROM valid_frames
WHERE message_type = 'KEEPALIVE'
