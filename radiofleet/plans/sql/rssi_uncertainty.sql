WITH readings AS (
    SELECT *, avg(rssi) OVER device AS device_mean, row_number() OVER device = 1 AS stands_for_device
    FROM log_rows
    WHERE from_device AND isfinite(rssi)
    WINDOW device AS (PARTITION BY run_sf, run_interval_s, network_id, source_device_id)
), conditions AS (
    SELECT run_sf, run_interval_s, count(*) AS n, n - 1 AS dof, count(*) FILTER (stands_for_device) AS devices,
           avg(rssi) AS mean_dbm, stddev_samp(rssi) / sqrt(n) AS standard_error,
           sqrt(sum(pow(rssi - device_mean, 2)) / nullif(n - devices, 0)) AS within_sd_db,
           stddev_samp(device_mean) FILTER (stands_for_device) AS between_sd_db
    FROM readings
    GROUP BY run_sf, run_interval_s
)
SELECT run_sf, run_interval_s, n, devices, mean_dbm,
       mean_dbm - (c0 + (c1 + (c2 + c3 / dof) / dof) / dof) * standard_error AS ci_low_dbm,
       2 * mean_dbm - ci_low_dbm AS ci_high_dbm, within_sd_db, between_sd_db
FROM conditions
LEFT JOIN t_975 ON dof BETWEEN least_dof AND most_dof
