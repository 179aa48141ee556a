SELECT spreading_factor, count(*) FILTER (message_type = 'COMMAND') AS commands,
       count(*) FILTER (message_type = 'ACK') AS acks, 100 * acks / commands AS rate_pct,
       count(delay_ms) AS delay_n, avg(delay_ms) / 1000 AS delay_mean_s, median(delay_ms) / 1000 AS delay_median_s
FROM log_rows
WHERE spreading_factor <> ''
GROUP BY spreading_factor
HAVING commands > 0
