-- A command leaves with the first release after it, or one release after the command before it.
WITH events AS (
    SELECT *, count(*) FILTER (from_device) OVER queue AS place,
           count(*) FILTER (NOT from_device) OVER queue AS releases
    FROM log_rows
    WHERE message_type = 'COMMAND' AND target_device_id IS NOT NULL AND (success OR NOT from_device)
    WINDOW queue AS (PARTITION BY run_id, target_device_id ORDER BY server_timestamp, log_id)
), scheduled AS (
    SELECT * REPLACE (place + max(releases + 1 - place) OVER (
               PARTITION BY run_id, target_device_id ORDER BY place) AS releases)
    FROM events
    WHERE from_device
), waits AS (
    SELECT scheduled.run_sf, scheduled.run_interval_s, (sent.us - scheduled.us) / 1000000 AS wait_s
    FROM scheduled
    LEFT JOIN (SELECT * FROM events WHERE NOT from_device) AS sent USING (run_id, target_device_id, releases)
)
SELECT run_sf, run_interval_s, count(*) AS queued, count(wait_s) AS released, queued - released AS pending,
       avg(wait_s) AS mean_s, median(wait_s) AS median_s, quantile_cont(wait_s, 0.95) AS p95_s, max(wait_s) AS max_s
FROM waits
GROUP BY run_sf, run_interval_s
