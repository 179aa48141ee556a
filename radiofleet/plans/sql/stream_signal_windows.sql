WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM valid_frames
    WHERE isfinite(rssi) AND rssi <> 0 AND spreading_factor IS NOT NULL
)
SELECT network_id, spreading_factor, window_start, count(*) AS readings, avg(rssi) AS rssi_mean,
       min(rssi) AS rssi_min, max(rssi) AS rssi_max
FROM windowed
GROUP BY network_id, spreading_factor, window_start
