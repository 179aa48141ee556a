WITH conditions AS (
    SELECT run_sf, run_interval_s, count(*) AS n, avg(delay_s) AS mean_s, median(delay_s) AS median_s,
           stddev_samp(delay_s) AS sd_s, min(delay_s) AS min_s, max(delay_s) AS max_s, n - 1 AS dof
    FROM delays
    GROUP BY run_sf, run_interval_s
)
SELECT conditions.* EXCLUDE (dof),
       mean_s - (c0 + (c1 + (c2 + c3 / dof) / dof) / dof) * sd_s / sqrt(n) AS ci_low_s,
       2 * mean_s - ci_low_s AS ci_high_s, n >= 30 AS enough_samples
FROM conditions
LEFT JOIN t_975 ON dof BETWEEN least_dof AND most_dof
