SELECT request_seq, network_id, requester_id, count(peer_device_id) AS expected, count(address) AS found,
       expected = 0 OR found > 0 AS success, found > 16 AS overflow
FROM roster_peers
GROUP BY request_seq, network_id, requester_id
