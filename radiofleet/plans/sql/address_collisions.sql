WITH shared AS (
    SELECT network_id, address, list_sort(list(DISTINCT device_id)) AS device_ids
    FROM valid_frames
    WHERE address IS NOT NULL
    GROUP BY network_id, address
    HAVING count(DISTINCT device_id) >= 2
)
SELECT *,
       EXISTS (SELECT 1 FROM valid_frames AS one JOIN valid_frames AS other USING (network_id, address)
               WHERE one.network_id = shared.network_id AND one.address = shared.address
                 AND one.device_id < other.device_id AND abs(one.us - other.us) < 300000000) AS active_together,
       (SELECT count(*) FROM valid_frames AS command
        WHERE command.network_id = shared.network_id AND command.target_address = shared.address) AS commands
FROM shared
