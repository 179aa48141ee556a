WITH counted AS (
    SELECT *, count(DISTINCT device_id) OVER (
               PARTITION BY network_id ORDER BY us RANGE BETWEEN 299999999 PRECEDING AND CURRENT ROW) AS active
    FROM valid_frames
)
SELECT network_id, day, max(active) AS peak_devices, first(ts ORDER BY active DESC, ts) AS peak_at,
       count(DISTINCT device_id) AS devices_heard
FROM counted
GROUP BY network_id, day
