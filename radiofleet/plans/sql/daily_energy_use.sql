SELECT network_id, device_id, day, count(*) AS frames, count(*) - count(tx_ma) AS unprofiled_frames,
       sum(tx_ma * tx_s + 12 * 0.1) / 3600 AS radio_mah,
       radio_mah + 0.01 * greatest(86400 - sum(tx_s + 0.1), 0) / 3600 AS total_mah
FROM valid_frames
LEFT JOIN power_profiles USING (spreading_factor)
GROUP BY network_id, device_id, day
