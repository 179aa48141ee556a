-- Valid frames with the times of the same device's frames before and after.
SELECT *, lag(us) OVER device AS previous_us, lead(us) OVER device AS next_us, lead(turn) OVER device AS next_turn
FROM valid_frames
WINDOW device AS (PARTITION BY network_id, device_id ORDER BY turn)
