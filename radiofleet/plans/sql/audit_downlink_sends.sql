WITH entries AS (
    SELECT *, NOT from_device AND message_type = 'ROSTER' AS is_roster FROM log_rows
), first_entries AS (
    SELECT * FROM entries
    WINDOW run AS (PARTITION BY run_id ORDER BY server_timestamp, log_id)
    QUALIFY NOT from_device AND NOT (
        is_roster AND lag(is_roster, 1, false) OVER run
        AND lag(target_device_id) OVER run IS NOT DISTINCT FROM target_device_id
        AND lag(session_id) OVER run IS NOT DISTINCT FROM session_id)
), sends AS (
    SELECT log_id, run_id, target_device_id AS device_id, us, success, payload_size_bytes,
           row_number() OVER (PARTITION BY run_id, target_device_id, us ORDER BY log_id) AS turn
    FROM first_entries
), frames AS (
    SELECT downlink_id, run_id, device_id, epoch_us(ts) AS us, payload,
           row_number() OVER (PARTITION BY run_id, device_id, ts ORDER BY downlink_id) AS turn
    FROM (SELECT DISTINCT * FROM downlink_frames)
)
SELECT downlink_id, log_id, run_id, device_id, make_timestamp(us) AT TIME ZONE 'UTC' AS ts,
       CASE WHEN log_id IS NULL THEN 'unlogged' WHEN downlink_id IS NULL THEN 'no_frame'
            WHEN success THEN 'sent' ELSE 'failed' END AS status,
       octet_length(payload) = payload_size_bytes AS size_matches
FROM frames FULL JOIN sends USING (run_id, device_id, us, turn)
