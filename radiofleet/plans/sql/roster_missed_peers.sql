WITH peers AS (
    SELECT DISTINCT downlink_id, source_device_id AS peer,
           CASE WHEN regexp_full_match(peer, '(?s)eui-.*[0-9A-Fa-f]{4}')
                THEN CAST('0x' || right(peer, 4) AS INT) END AS address
    FROM sent_rosters
    JOIN log_rows USING (run_id)
    WHERE from_device AND source_device_id <> device_id AND us <= epoch_us(ts) AND us > epoch_us(ts) - 300000000
)
SELECT downlink_id, run_id, len(list_distinct(addresses)) AS listed, count(peer) AS heard,
       count(address) FILTER (NOT list_contains(addresses, address)) AS missed,
       count(peer) - count(address) AS unaddressable,
       listed - count(DISTINCT address) FILTER (list_contains(addresses, address)) AS phantom
FROM sent_rosters
LEFT JOIN peers USING (downlink_id)
GROUP BY downlink_id, run_id, addresses
