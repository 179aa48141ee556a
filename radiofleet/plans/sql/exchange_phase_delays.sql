WITH phases AS (
    SELECT run_id, session_id, min(us) FILTER (message_type = 'DISCOVER') AS discover,
           min(us) FILTER (message_type = 'ROSTER') AS roster,
           min(us) FILTER (message_type = 'COMMAND' AND from_device) AS command,
           min(us) FILTER (message_type = 'ACK') AS ack
    FROM log_rows
    WHERE session_id IS NOT NULL
    GROUP BY run_id, session_id
)
SELECT run_id, session_id,
       CASE WHEN ack IS NOT NULL THEN 'acknowledged' WHEN command IS NOT NULL THEN 'commanded'
            WHEN roster IS NOT NULL THEN 'listed' ELSE 'opened' END AS stage,
       roster - discover AS discover_to_roster_us, command - discover AS discover_to_command_us,
       ack - command AS command_to_ack_us
FROM phases
WHERE discover IS NOT NULL
