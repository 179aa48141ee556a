WITH requests AS (
    SELECT *, max(us) FILTER (message_type = 'DISCOVER') OVER (
               PARTITION BY run_id, source_device_id ORDER BY server_timestamp, log_id) AS newest_discover_us
    FROM log_rows
), sessions AS (
    SELECT run_sf, run_interval_s, min(delay_ms) / 1000 AS delay_s,
           (max(newest_discover_us) FILTER (message_type = 'COMMAND' AND from_device)
            - min(us) FILTER (message_type = 'DISCOVER' AND from_device)) / 1000000 AS begun_after_s
    FROM requests
    WHERE session_id IS NOT NULL
    GROUP BY run_sf, run_interval_s, run_id, session_id
)
SELECT run_sf, run_interval_s, count(*) AS sessions, count(*) FILTER (begun_after_s > 0) AS stale,
       avg(delay_s) AS logged_mean_s, avg(delay_s - greatest(begun_after_s, 0)) AS corrected_mean_s,
       greatest(max(begun_after_s), 0) AS max_excess_s
FROM sessions
WHERE delay_s IS NOT NULL AND begun_after_s IS NOT NULL
GROUP BY run_sf, run_interval_s
