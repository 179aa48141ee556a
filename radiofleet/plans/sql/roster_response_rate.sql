SELECT run_sf, run_interval_s, count(*) FILTER (message_type = 'DISCOVER') AS discovers,
       count(*) FILTER (message_type = 'ROSTER') AS roster_rows,
       count(*) FILTER (message_type = 'ROSTER' AND success) AS successful_roster_rows,
       count(DISTINCT (run_id, session_id)) FILTER (message_type = 'ROSTER' AND session_id IS NOT NULL) AS rosters,
       coalesce(100 * roster_rows / nullif(discovers, 0), 0) AS rate_pct,
       coalesce(100 * rosters / nullif(discovers, 0), 0) AS corrected_rate_pct
FROM log_rows
GROUP BY run_sf, run_interval_s
