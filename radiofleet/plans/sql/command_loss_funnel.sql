WITH kinds AS (
    SELECT *, CASE WHEN message_type = 'ACK' THEN 'ack'
                   WHEN message_type = 'COMMAND' AND from_device THEN 'command'
                   WHEN message_type = 'COMMAND' AND target_device_id IS NOT NULL THEN if(success, 'sent', 'failed')
              END AS kind
    FROM log_rows
), followed AS (
    SELECT *, lead(kind) OVER (
               PARTITION BY run_id, CASE kind WHEN 'ack' THEN source_device_id WHEN 'sent' THEN target_device_id END
               ORDER BY server_timestamp, log_id) AS next_kind
    FROM kinds
), counts AS (
    SELECT run_sf, run_interval_s, count(*) FILTER (kind = 'command') AS commands,
           count(*) FILTER (kind = 'command' AND NOT success) AS unresolved, count(*) FILTER (kind = 'sent') AS sent,
           count(*) FILTER (kind = 'failed') AS send_failed,
           count(*) FILTER (kind = 'sent' AND next_kind = 'ack') AS acknowledged,
           count(*) FILTER (kind = 'ack') - acknowledged AS stray_acks,
           nullif(sent, 0) AS n, acknowledged / n AS p, 1.959964e0 AS z,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) AS margin
    FROM followed
    GROUP BY run_sf, run_interval_s
)
SELECT * EXCLUDE (n, p, z, margin), 100 * p AS ack_pct,
       if(p = 0, 0, 100 * (p + z * z / (2 * n) - margin) / (1 + z * z / n)) AS ci_low_pct,
       100 * (p + z * z / (2 * n) + margin) / (1 + z * z / n) AS ci_high_pct
FROM counts
