SELECT DISTINCT network_id, device_id, address
FROM valid_frames
