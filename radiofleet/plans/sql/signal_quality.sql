SELECT network_id, source_device_id,
       count(sample_rssi) AS rssi_n, avg(sample_rssi) AS rssi_mean, stddev_samp(sample_rssi) AS rssi_sd,
       min(sample_rssi) AS rssi_min, max(sample_rssi) AS rssi_max,
       count(sample_snr) AS snr_n, avg(sample_snr) AS snr_mean, stddev_samp(sample_snr) AS snr_sd,
       min(sample_snr) AS snr_min, max(sample_snr) AS snr_max
FROM log_rows
WHERE rssi IS NOT NULL AND snr IS NOT NULL
GROUP BY network_id, source_device_id
