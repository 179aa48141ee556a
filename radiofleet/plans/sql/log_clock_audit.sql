WITH clocks AS (
    SELECT run_id, logged_at, CAST(floor((epoch_us(logged_at) - us) / 60000000 + 0.5) AS BIGINT) AS minutes,
           lag(logged_at) OVER (PARTITION BY run_id ORDER BY server_timestamp, log_id) AS previous
    FROM log_rows
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY run_id, minutes) AS alike FROM clocks
)
SELECT run_id, count(*) AS log_rows, first(minutes ORDER BY alike DESC, minutes) AS offset_minutes,
       count(*) - max(alike) AS off_rows, count(*) FILTER (logged_at < previous) AS backward_steps,
       count(*) FILTER (logged_at = previous) AS tied_steps
FROM counted
GROUP BY run_id
