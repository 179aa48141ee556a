-- The message log with each row's time in microseconds, its run's condition and, on ACKs, its delay.
SELECT message_log.*, run_sf, run_interval_s,
       CAST(round(server_timestamp * 1000000) AS BIGINT) AS us,
       source_device_id <> 'SERVER' AS from_device,
       CASE WHEN message_type = 'ACK' THEN end_to_end_delay_ms END AS delay_ms,
       CASE WHEN snr IS NOT NULL AND isfinite(rssi) THEN rssi END AS sample_rssi,
       CASE WHEN rssi IS NOT NULL AND isfinite(snr) THEN snr END AS sample_snr
FROM message_log
LEFT JOIN experiment_runs USING (run_id)
