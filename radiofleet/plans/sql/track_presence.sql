SELECT network_id, device_id, ts AS changed_at, true AS active
FROM frame_gaps
WHERE coalesce(us - previous_us >= 300000000, true)
UNION ALL
SELECT network_id, device_id, ts + INTERVAL 300 SECOND, false
FROM frame_gaps
WHERE coalesce(next_us, (SELECT max(us) FROM frame_gaps)) - us >= 300000000
