WITH sized AS (
    SELECT run_id, len(addresses) AS found, CASE WHEN device_count >= 1 THEN device_count - 1 END AS expected
    FROM sent_rosters
    LEFT JOIN experiment_runs USING (run_id)
)
SELECT run_id, count(*) AS rosters, count(*) FILTER (found = 0) AS empty_rosters, avg(found) AS mean_found, expected,
       100 * avg(CAST(found >= expected AS INT)) AS complete_pct
FROM sized
GROUP BY run_id, expected
