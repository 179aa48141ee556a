SELECT request_seq, network_id, requester_id,
       concat('80', string_agg(printf('%04X', address), '' ORDER BY registered)) AS frame_hex,
       CAST(1 + 2 * count(address) AS INT) AS payload_size_bytes
FROM roster_peers
GROUP BY request_seq, network_id, requester_id
