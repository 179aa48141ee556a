SELECT network_id,
       CAST(row_number() OVER (PARTITION BY network_id ORDER BY median(rssi), device_id) AS INT) AS position,
       device_id, count(*) AS readings, median(rssi) AS median_rssi
FROM valid_frames
WHERE isfinite(rssi) AND rssi <> 0
GROUP BY network_id, device_id
HAVING readings >= 30
QUALIFY position <= 3
