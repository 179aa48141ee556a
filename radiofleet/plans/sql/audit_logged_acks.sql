WITH recomputed AS (
    SELECT log_id, run_id, session_id, end_to_end_delay_ms AS logged_delay_ms,
           CAST(floor((us - (SELECT min(us) FROM log_rows AS discover
                             WHERE discover.message_type = 'DISCOVER' AND discover.run_id = ack.run_id
                               AND discover.session_id = ack.session_id)) / 1000) AS BIGINT) AS recomputed_ms
    FROM log_rows AS ack
    WHERE message_type = 'ACK'
)
SELECT *, CASE WHEN session_id IS NULL THEN 'unmatched' WHEN recomputed_ms IS NULL THEN 'no_discover'
               WHEN logged_delay_ms IS NULL THEN 'no_delay'
               WHEN abs(logged_delay_ms - recomputed_ms) > 2 THEN 'mismatch' ELSE 'ok' END AS verdict
FROM recomputed
