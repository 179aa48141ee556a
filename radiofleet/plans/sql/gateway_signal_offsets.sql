WITH RECURSIVE fitted AS (
    SELECT network_id, device_id, gateway_id, rssi, 0 AS step, 0e0 AS gateway_offset
    FROM gateway_readings
    WHERE device_id <> '' AND gateway_id <> ''
    UNION ALL
    SELECT network_id, device_id, gateway_id, rssi, step + 1, avg(rssi - device_level) OVER (PARTITION BY gateway_id)
    FROM (SELECT *, avg(rssi - gateway_offset) OVER (PARTITION BY network_id, device_id) AS device_level
          FROM fitted
          WHERE step < 10)
)
SELECT gateway_id, count(*) AS readings, count(DISTINCT (network_id, device_id)) AS devices,
       avg(rssi) AS mean_rssi, round(max(gateway_offset), 6) AS offset_db
FROM fitted
WHERE step = 10
GROUP BY gateway_id
