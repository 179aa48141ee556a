WITH landed AS (
    SELECT network_id, count(*) AS copies,
           greatest(0, max(epoch_us(ts)) OVER (
               PARTITION BY network_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - epoch_us(ts)) AS lateness
    FROM uplink_frames
    GROUP BY network_id, seq, ts
)
SELECT network_id, count(*) AS frames, CAST(sum(copies - 1) AS BIGINT) AS repeats,
       count(*) FILTER (lateness > 0) AS late_frames, count(*) FILTER (lateness > 300000000) AS very_late_frames,
       max(lateness) AS max_lateness_us
FROM landed
GROUP BY network_id
