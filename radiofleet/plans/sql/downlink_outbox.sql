SELECT DISTINCT downlink_id,
       'v3/' || network_id || '@ttn/devices/' || device_id || '/down/push' AS topic,
       '{"downlinks": [{"f_port": 1, "frm_payload": "' || base64(payload) || '", "priority": "NORMAL"}]}' AS value
FROM downlink_frames
WHERE payload IS NOT NULL
