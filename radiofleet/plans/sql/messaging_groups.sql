WITH RECURSIVE commanded AS (
    SELECT DISTINCT network_id, source_device_id AS device_id, target_device_id AS peer
    FROM log_rows
    WHERE message_type = 'COMMAND' AND success AND from_device AND target_device_id <> 'SERVER'
), links AS (
    SELECT network_id, device_id, peer FROM commanded
    UNION SELECT network_id, peer, device_id FROM commanded
    UNION SELECT network_id, source_device_id, source_device_id FROM log_rows WHERE from_device
), reachable AS (
    SELECT network_id, device_id, device_id AS peer FROM links
    UNION
    SELECT reachable.network_id, reachable.device_id, links.peer
    FROM reachable
    JOIN links ON links.network_id = reachable.network_id AND links.device_id = reachable.peer
)
SELECT network_id, device_id, min(peer) AS group_id, count(*) AS group_size
FROM reachable
GROUP BY network_id, device_id
