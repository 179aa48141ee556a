SELECT network_id, count(*) AS n, avg(delay_s) AS mean_s, median(delay_s) AS median_s, stddev_samp(delay_s) AS sd_s,
       min(delay_s) AS min_s, max(delay_s) AS max_s
FROM delays
GROUP BY network_id
