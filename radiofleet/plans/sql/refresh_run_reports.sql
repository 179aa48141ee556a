SELECT run_id, count(*) AS log_rows, count(*) FILTER (message_type = 'DISCOVER') AS discovers,
       count(*) FILTER (message_type = 'ROSTER') AS rosters, count(*) FILTER (message_type = 'COMMAND') AS commands,
       count(*) FILTER (message_type = 'ACK') AS acks,
       coalesce(100 * rosters / nullif(discovers, 0), 0) AS roster_rate_pct,
       coalesce(100 * acks / nullif(commands, 0), 0) AS delivery_rate_pct,
       count(delay_ms) AS delay_n, avg(delay_ms) / 1000 AS delay_mean_s, stddev_samp(delay_ms) / 1000 AS delay_sd_s,
       avg(sample_rssi) AS rssi_mean
FROM log_rows
GROUP BY run_id
