-- Valid frames with the turn at which their sender registered, if every DISCOVER sweeps.
WITH swept AS (
    SELECT *, max(us) FILTER (message_type = 'DISCOVER') OVER (
               PARTITION BY network_id ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS sweep_us
    FROM frame_gaps
)
SELECT *, max(turn) FILTER (previous_us IS NULL OR sweep_us - previous_us >= 300000000) OVER (
           PARTITION BY network_id, device_id ORDER BY turn) AS registered
FROM swept
