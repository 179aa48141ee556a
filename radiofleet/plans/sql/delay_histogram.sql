WITH bins AS (
    SELECT network_id, if(min(delay_ms) = max(delay_ms), 500, 0) AS margin, min(delay_ms) - margin AS low,
           max(delay_ms) + margin - low AS width, unnest(range(1, 11)) AS bin
    FROM delays
    GROUP BY network_id
)
SELECT network_id, CAST(bin AS INT) AS bin, (low + width * (bin - 1) / 10) / 1000 AS low_s,
       (low + width * bin / 10) / 1000 AS high_s,
       count(*) FILTER (10 * (delay_ms - low) >= width * (bin - 1)
                        AND (10 * (delay_ms - low) < width * bin OR bin = 10)) AS n
FROM bins
JOIN delays USING (network_id)
GROUP BY network_id, bin, low, width
