SELECT downlink_id, CAST(generate_subscripts(addresses, 1) - 1 AS INT) AS position, network_id, device_id,
       unnest(addresses) AS address
FROM sent_rosters
