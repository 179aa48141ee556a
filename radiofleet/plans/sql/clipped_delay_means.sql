WITH RECURSIVE clipping AS (
    SELECT run_sf, run_interval_s, count(*) AS n, 0 AS rounds, list(delay_ms) AS remaining
    FROM delays
    GROUP BY run_sf, run_interval_s
    UNION ALL
    SELECT run_sf, run_interval_s, n, rounds + 1, survivors
    FROM (SELECT *, [ms FOR ms IN remaining IF abs(ms - mean) <= 3 * sd] AS survivors
          FROM (SELECT *, list_avg(remaining) AS mean, coalesce(list_stddev_samp(remaining), 0) AS sd FROM clipping))
    WHERE len(survivors) < len(remaining)
)
SELECT run_sf, run_interval_s, n, len(remaining) AS kept, rounds, list_avg(remaining) / 1000 AS mean_s,
       list_stddev_samp(remaining) / 1000 AS sd_s, list_min(remaining) / 1000 AS min_s,
       list_max(remaining) / 1000 AS max_s
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY run_sf, run_interval_s)
