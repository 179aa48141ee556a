WITH conditions AS (
    SELECT run_sf, run_interval_s, count(*) AS n, median(delay_ms) / 1000 AS median_delay_s,
           (tx_ma * tx_s + 0.01 * (run_interval_s - tx_s - 0.1) + 12 * 0.1) / run_interval_s AS avg_current_ma,
           2000 / avg_current_ma / 24 AS battery_days
    FROM delays
    LEFT JOIN power_profiles ON power_profiles.spreading_factor = run_sf
    WHERE run_sf IS NOT NULL AND run_interval_s > 0
    GROUP BY run_sf, run_interval_s, tx_ma, tx_s
)
SELECT *, CASE WHEN battery_days IS NOT NULL THEN NOT EXISTS (
              SELECT 1 FROM conditions AS other
              WHERE other.median_delay_s <= own.median_delay_s AND other.battery_days >= own.battery_days
                AND (other.median_delay_s < own.median_delay_s OR other.battery_days > own.battery_days)
          ) END AS efficient
FROM conditions AS own
