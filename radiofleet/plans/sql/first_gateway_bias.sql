WITH shortfalls AS (
    SELECT network_id, count(*) AS readings, max(rssi) - max(rssi) FILTER (place = 1) AS shortfall
    FROM gateway_readings
    GROUP BY network_id, seq
    HAVING min(place) = 1
)
SELECT network_id, count(*) AS records, count(*) FILTER (readings >= 2) AS multi_gateway,
       count(*) FILTER (shortfall > 0) AS first_not_best,
       avg(shortfall) AS mean_shortfall_db, max(shortfall) AS max_shortfall_db
FROM shortfalls
GROUP BY network_id
