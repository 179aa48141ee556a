-- Each DISCOVER with each other device whose latest frame is recent; one row of nulls if there is none.
SELECT request.seq AS request_seq, request.network_id, request.device_id AS requester_id,
       peer.device_id AS peer_device_id, peer.address, peer.registered
FROM (SELECT * FROM valid_frames WHERE message_type = 'DISCOVER') AS request
LEFT JOIN registered_frames AS peer
       ON peer.network_id = request.network_id AND peer.device_id <> request.device_id
      AND peer.turn < request.turn AND coalesce(peer.next_turn, 9223372036854775807) > request.turn
      AND peer.us > request.us - 300000000
