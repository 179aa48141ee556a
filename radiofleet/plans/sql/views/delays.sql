-- The ACK rows that carry a delay.
SELECT *, delay_ms / 1000 AS delay_s FROM log_rows WHERE delay_ms IS NOT NULL
