WITH measures AS (
    SELECT spreading_factor, if(isfinite(rssi), rssi, NULL) AS rssi, if(isfinite(snr), snr, NULL) AS snr, delay_ms
    FROM log_rows
    WHERE spreading_factor <> ''
), pairs AS (
    SELECT spreading_factor, 'rssi_snr' AS pair, rssi AS x, snr AS y FROM measures
    UNION ALL SELECT spreading_factor, 'rssi_delay', rssi, delay_ms FROM measures
    UNION ALL SELECT spreading_factor, 'snr_delay', snr, delay_ms FROM measures
)
SELECT spreading_factor, pair, count(x + y) AS n, if(isfinite(corr(x, y)), corr(x, y), NULL) AS pearson_r
FROM pairs
GROUP BY spreading_factor, pair
