WITH labels AS (
    SELECT network_id, device_id, arg_max(spreading_factor, turn) AS spreading_factor FROM valid_frames GROUP BY ALL
), intervals AS (
    SELECT network_id, device_id, median(gap_us) / 1000000 AS seconds FROM keepalive_gaps GROUP BY ALL
)
SELECT network_id, device_id, spreading_factor, seconds AS observed_interval_s,
       (tx_ma * tx_s + 0.01 * (seconds - tx_s - 0.1) + 12 * 0.1) / nullif(seconds, 0) AS avg_current_ma,
       2000 / avg_current_ma / 24 AS battery_days
FROM labels
LEFT JOIN intervals USING (network_id, device_id)
LEFT JOIN power_profiles USING (spreading_factor)
