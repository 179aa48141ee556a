SELECT seq, network_id, ts, device_id, frm_payload, rssi, snr, spreading_factor
FROM envelopes
