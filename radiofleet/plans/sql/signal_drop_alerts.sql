SELECT seq, network_id, device_id, ts, rssi, avg(rssi) OVER recent AS baseline_rssi
FROM valid_frames
WHERE isfinite(rssi) AND rssi <> 0
WINDOW recent AS (PARTITION BY network_id, device_id ORDER BY turn ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent = 30 AND rssi <= baseline_rssi - 10
