WITH totals AS (
    SELECT run_id, count(*) AS log_rows,
           coalesce(100 * count(*) FILTER (message_type = 'ROSTER')
                    / nullif(count(*) FILTER (message_type = 'DISCOVER'), 0), 0) AS roster_rate_pct,
           count(*) FILTER (message_type = 'ROSTER' AND success) AS successful_rosters,
           coalesce(100 * count(*) FILTER (message_type = 'ACK')
                    / nullif(count(*) FILTER (message_type = 'COMMAND'), 0), 0) AS delivery_rate_pct,
           count(delay_ms) AS delay_n, avg(delay_ms) / 1000 AS delay_mean_s, median(delay_ms) / 1000 AS delay_median_s,
           stddev_samp(delay_ms) / 1000 AS delay_sd_s, min(delay_ms) / 1000 AS delay_min_s,
           max(delay_ms) / 1000 AS delay_max_s, delay_mean_s AS ci_low_s, delay_mean_s AS ci_high_s,
           count(sample_rssi) AS rssi_n, avg(sample_rssi) AS rssi_mean, stddev_samp(sample_rssi) AS rssi_sd,
           min(sample_rssi) AS rssi_min, max(sample_rssi) AS rssi_max,
           count(sample_snr) AS snr_n, avg(sample_snr) AS snr_mean, stddev_samp(sample_snr) AS snr_sd,
           min(sample_snr) AS snr_min, max(sample_snr) AS snr_max, delay_n - 1 AS dof
    FROM log_rows
    GROUP BY run_id
), margins AS (
    SELECT totals.*, (c0 + (c1 + (c2 + c3 / dof) / dof) / dof) * delay_sd_s / sqrt(delay_n) AS margin
    FROM totals
    LEFT JOIN t_975 ON dof BETWEEN least_dof AND most_dof
)
SELECT * EXCLUDE (dof, margin) REPLACE (ci_low_s - margin AS ci_low_s, ci_high_s + margin AS ci_high_s)
FROM margins
