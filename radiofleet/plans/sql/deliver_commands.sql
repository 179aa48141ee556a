SELECT command_id, network_id, target_device_id, '03' || coalesce(nullif(hex(body), ''), '42') AS frame_hex,
       delivered_seq, delivered_at, (epoch_us(delivered_at) - epoch_us(queued_at)) // 1000 AS wait_ms
FROM deliveries
