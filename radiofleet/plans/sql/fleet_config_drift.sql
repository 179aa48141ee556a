WITH labels AS (
    SELECT network_id, device_id, true AS heard,
           any_value(spreading_factor ORDER BY frames DESC, spreading_factor) AS observed_sf
    FROM (SELECT network_id, device_id, spreading_factor, count(*) AS frames FROM valid_frames GROUP BY ALL)
    GROUP BY network_id, device_id
), intervals AS (
    SELECT network_id, device_id, median(gap_us) / 1000000 AS observed_interval_s FROM keepalive_gaps GROUP BY ALL
)
SELECT network_id, device_id,
       CASE WHEN heard AND listed THEN 'heard' WHEN heard THEN 'unlisted' ELSE 'silent' END AS status,
       observed_sf, observed_interval_s, observed_sf <> spreading_factor AS sf_drift,
       CASE WHEN poll_interval_s > 0 THEN abs(observed_interval_s - poll_interval_s) > poll_interval_s / 4
       END AS interval_drift
FROM labels
LEFT JOIN intervals USING (network_id, device_id)
FULL JOIN (SELECT *, true AS listed FROM fleet_devices) USING (network_id, device_id)
