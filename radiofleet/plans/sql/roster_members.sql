SELECT request_seq, CAST(row_number() OVER (PARTITION BY request_seq ORDER BY registered) - 1 AS INT) AS position,
       network_id, requester_id, peer_device_id, address
FROM roster_peers
WHERE peer_device_id IS NOT NULL
