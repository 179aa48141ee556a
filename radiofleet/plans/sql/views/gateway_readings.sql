-- Each reception with a non-zero numeric RSSI, and its place, from 1, in its record's list.
WITH listed AS (
    SELECT seq, network_id, device_id, json_extract(doc, '$.uplink_message.rx_metadata[*]') AS entries FROM envelopes
), receptions AS (
    SELECT seq, network_id, device_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM listed
)
SELECT seq, network_id, device_id, place, entry ->> '$.gateway_ids.gateway_id' AS gateway_id,
       CASE WHEN json_type(entry, '$.rssi') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(entry ->> '$.rssi' AS DOUBLE) END AS rssi
FROM receptions
WHERE rssi <> 0
