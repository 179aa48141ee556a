WITH spans AS (
    SELECT network_id, device_id, CAST(floor(gap_us / (poll_interval_s * 1e6) + 0.5) AS BIGINT) AS k
    FROM keepalive_gaps
    JOIN fleet_devices USING (network_id, device_id)
    WHERE poll_interval_s > 0
)
SELECT network_id, device_id, count(*) AS keepalives,
       CAST(coalesce(sum(greatest(k - 1, 0)) FILTER (k <= 5), 0) AS BIGINT) AS missed,
       count(*) FILTER (k > 5) AS outages, 100 * missed / (missed + keepalives) AS loss_pct
FROM spans
GROUP BY network_id, device_id
HAVING keepalives >= 2
