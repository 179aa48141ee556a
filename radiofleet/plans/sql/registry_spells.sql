WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY server_timestamp, log_id) AS turn FROM log_rows
), uplinks AS (
    SELECT run_id, source_device_id AS device_id, log_id, us, turn,
           lead(turn, 1, 9223372036854775807) OVER (PARTITION BY run_id, source_device_id ORDER BY turn) AS next_turn
    FROM ordered
    WHERE from_device
), followed AS (
    SELECT *, (SELECT arg_min(sweep.log_id, sweep.turn) FROM ordered AS sweep
               WHERE sweep.run_id = uplinks.run_id AND sweep.message_type = 'ROSTER' AND NOT sweep.from_device
                 AND sweep.us >= uplinks.us + 300000000 AND sweep.turn < uplinks.next_turn) AS evicted_by
    FROM uplinks
), numbered AS (
    SELECT *, count(evicted_by) OVER (PARTITION BY run_id, device_id ORDER BY turn DESC) AS spell FROM followed
)
SELECT arg_min(log_id, turn) AS registered_log_id, run_id, device_id, max(evicted_by) AS evicted_log_id,
       count(*) AS uplinks
FROM numbered
GROUP BY run_id, device_id, spell
