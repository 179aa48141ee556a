WITH readings AS (
    SELECT run_sf, run_interval_s, rssi, min(rssi) OVER condition AS weakest, max(rssi) OVER condition AS strongest
    FROM log_rows
    WHERE isfinite(rssi)
    WINDOW condition AS (PARTITION BY run_sf, run_interval_s)
), bins AS (
    SELECT *, if(weakest = strongest, weakest - 0.5, weakest) AS low,
           if(weakest = strongest, 1, strongest - weakest) AS width, unnest(range(1, 16)) AS bin
    FROM readings
)
SELECT run_sf, run_interval_s, CAST(bin AS INT) AS bin, low + width * (bin - 1) / 15 AS low_dbm,
       low + width * bin / 15 AS high_dbm,
       count(*) FILTER (15 * (rssi - low) >= width * (bin - 1) AND (15 * (rssi - low) < width * bin OR bin = 15)) AS n
FROM bins
GROUP BY run_sf, run_interval_s, bin, low, width
