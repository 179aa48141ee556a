-- Each sent roster once, with the addresses it lists.
SELECT *, [CAST('0x' || pair AS INT) FOR pair IN regexp_extract_all(hex(payload)[3:], '.{4}')] AS addresses
FROM (SELECT DISTINCT * FROM downlink_frames)
WHERE hex(payload) LIKE '80%'
