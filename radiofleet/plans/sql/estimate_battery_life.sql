SELECT network_id, device_id, spreading_factor, poll_interval_s,
       CASE WHEN poll_interval_s > 0
            THEN (tx_ma * tx_s + 0.01 * (poll_interval_s - tx_s - 0.1) + 12 * 0.1) / poll_interval_s
       END AS avg_current_ma,
       2000 / avg_current_ma / 24 AS battery_days
FROM fleet_devices
LEFT JOIN power_profiles USING (spreading_factor)
