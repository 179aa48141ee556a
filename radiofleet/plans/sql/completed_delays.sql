SELECT log_id, run_id, source_device_id, session_id, spreading_factor, delay_s
FROM delays
