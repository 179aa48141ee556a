WITH timed AS (
    SELECT *, CAST(spreading_factor[3:] AS INT) AS s, octet_length(payload) + 13 AS l, if(s >= 11, 2, 0) AS d,
           (20.25 + 5 * ceil((8 * l - 4 * s + 44) / (4 * (s - d)))) * 8 * pow(2, s) AS on_air_us
    FROM valid_frames
    WHERE spreading_factor IN ('SF7', 'SF8', 'SF9', 'SF10', 'SF11', 'SF12')
)
SELECT network_id, device_id, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start,
       count(*) AS frames, CAST(sum(on_air_us) AS BIGINT) AS airtime_us, airtime_us > 36000000 AS over_limit
FROM timed
GROUP BY network_id, device_id, hour_start
