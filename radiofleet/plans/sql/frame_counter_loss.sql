WITH counted AS (
    SELECT *, CAST(doc ->> '$.uplink_message.f_cnt' AS BIGINT) AS counter FROM envelopes
), steps AS (
    SELECT *, counter - lag(counter) OVER (PARTITION BY network_id, device_id ORDER BY ts, seq) AS rise
    FROM counted
    WHERE device_id <> '' AND counter IS NOT NULL
)
SELECT network_id, device_id, count(*) AS received,
       CAST(coalesce(sum(rise - 1) FILTER (rise > 0), 0) AS BIGINT) AS lost,
       count(*) FILTER (rise = 0) AS duplicates, count(*) FILTER (rise < 0) AS resets,
       100 * lost / (lost + received - duplicates) AS loss_pct
FROM steps
GROUP BY network_id, device_id
