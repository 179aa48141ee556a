SELECT seq, network_id, ts, reason, nullif(device_id, '') AS device_id, envelope
FROM checked_records
WHERE reason IS NOT NULL
