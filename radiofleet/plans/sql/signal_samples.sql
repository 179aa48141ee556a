SELECT log_id, run_id, source_device_id, message_type, spreading_factor, sample_rssi AS rssi, sample_snr AS snr
FROM log_rows
WHERE log_rows.rssi IS NOT NULL AND log_rows.snr IS NOT NULL
