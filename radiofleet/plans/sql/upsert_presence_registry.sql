WITH merged AS (
    SELECT network_id, device_id, greatest(saved.last_seen, heard.ts) AS last_seen,
           CASE WHEN saved.last_seen IS NULL THEN 'inserted'
                WHEN heard.ts > saved.last_seen THEN 'updated' ELSE 'kept' END AS change
    FROM presence_registry AS saved
    FULL JOIN (SELECT network_id, device_id, max(ts) AS ts FROM valid_frames GROUP BY ALL) AS heard
         USING (network_id, device_id)
)
SELECT *, last_seen + INTERVAL 300 SECOND <= max(last_seen) OVER (PARTITION BY network_id) AS evicted
FROM merged
