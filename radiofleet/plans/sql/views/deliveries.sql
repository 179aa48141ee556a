-- Each queued command with the frame that releases it. Number a target's commands and frames: a command
-- leaves with the first frame after it, or one frame after the command before it, whichever is later.
WITH chances AS (
    SELECT network_id, device_id AS target_device_id, seq, ts,
           row_number() OVER (PARTITION BY network_id, device_id ORDER BY turn) AS frame_number
    FROM valid_frames
), commands AS (
    SELECT *, row_number() OVER (PARTITION BY network_id, target_device_id ORDER BY queued_at, command_id) AS place,
           (SELECT count(*) + 1 FROM chances
            WHERE chances.network_id = queued.network_id AND chances.target_device_id = queued.target_device_id
              AND chances.ts <= queued.queued_at) AS first_chance
    FROM (SELECT DISTINCT * FROM queued_commands WHERE target_device_id IS NOT NULL) AS queued
), scheduled AS (
    SELECT *, place + max(first_chance - place) OVER (
               PARTITION BY network_id, target_device_id ORDER BY place) AS frame_number
    FROM commands
)
SELECT scheduled.*, seq AS delivered_seq, ts AS delivered_at
FROM scheduled
LEFT JOIN chances USING (network_id, target_device_id, frame_number)
