SELECT network_id, message_type, count(*) AS messages,
       CAST(row_number() OVER (PARTITION BY network_id ORDER BY count(*) DESC, message_type) AS INT) AS position
FROM message_log
GROUP BY network_id, message_type
