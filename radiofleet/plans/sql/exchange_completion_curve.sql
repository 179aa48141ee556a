WITH timed AS (
    SELECT *, max(us) OVER (PARTITION BY run_id) AS run_end_us,
           min(us) FILTER (message_type = 'DISCOVER') OVER (PARTITION BY run_id, session_id) AS start_us
    FROM log_rows
), exchanges AS (
    SELECT run_sf, run_interval_s, min(us) FILTER (message_type = 'ACK' AND us >= start_us) AS ack_us,
           (coalesce(ack_us, run_end_us) - start_us) // 1000000 AS elapsed_s
    FROM timed
    WHERE session_id IS NOT NULL AND start_us IS NOT NULL
    GROUP BY run_id, session_id, run_sf, run_interval_s, start_us, run_end_us
), durations AS (
    SELECT run_sf, run_interval_s, elapsed_s,
           CAST(sum(count(*)) OVER (PARTITION BY run_sf, run_interval_s ORDER BY elapsed_s DESC) AS BIGINT) AS at_risk,
           count(ack_us) AS completed, count(*) - count(ack_us) AS unfinished
    FROM exchanges
    GROUP BY run_sf, run_interval_s, elapsed_s
)
SELECT *, 1 - product(1 - completed / at_risk) OVER (PARTITION BY run_sf, run_interval_s ORDER BY elapsed_s)
              AS completed_share
FROM durations
