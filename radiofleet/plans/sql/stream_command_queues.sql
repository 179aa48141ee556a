WITH depths AS (
    SELECT *, (SELECT count(*) FROM deliveries AS ahead
               WHERE ahead.network_id = command.network_id AND ahead.target_device_id = command.target_device_id
                 AND ahead.place <= command.place AND coalesce(ahead.delivered_at > command.queued_at, true)) AS depth
    FROM deliveries AS command
)
SELECT network_id, target_device_id, count(*) AS queued, count(delivered_at) AS delivered,
       queued - delivered AS pending, max(depth) AS peak_depth,
       min(queued_at) FILTER (delivered_at IS NULL) AS oldest_pending_at
FROM depths
GROUP BY network_id, target_device_id
