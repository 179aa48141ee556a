SELECT network_id, spreading_factor, count(*) AS n, avg(delay_s) AS mean_s, stddev_samp(delay_s) AS sd_s
FROM delays
WHERE spreading_factor <> ''
GROUP BY network_id, spreading_factor
