WITH numbered AS (
    SELECT *, count(*) FILTER (us - previous_us >= 300000000) OVER (
               PARTITION BY network_id, device_id ORDER BY turn) AS period
    FROM frame_gaps
)
SELECT network_id, device_id, min(ts) AS active_from, max(ts) AS last_seen,
       max(ts) + INTERVAL 300 SECOND AS active_until, count(*) AS frames
FROM numbered
GROUP BY network_id, device_id, period
