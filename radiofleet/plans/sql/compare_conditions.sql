WITH conditions AS (
    SELECT run_sf AS sf, run_interval_s AS seconds, count(*) AS n, avg(delay_s) AS mean, var_samp(delay_s) / n AS v
    FROM delays
    WHERE run_sf IS NOT NULL AND run_interval_s IS NOT NULL
    GROUP BY run_sf, run_interval_s
    HAVING n >= 2
), pairs AS (
    SELECT a.sf AS sf_a, a.seconds AS interval_a, b.sf AS sf_b, b.seconds AS interval_b, a.n AS n_a, b.n AS n_b,
           b.mean - a.mean AS diff_s, diff_s / sqrt(nullif(a.v + b.v, 0)) AS t_value,
           pow(a.v + b.v, 2) / nullif(a.v * a.v / (a.n - 1) + b.v * b.v / (b.n - 1), 0) AS dof,
           atan(least(abs(t_value), 20) / sqrt(dof)) AS angle
    FROM conditions AS a
    JOIN conditions AS b ON (a.sf = b.sf AND a.seconds < b.seconds) OR (a.seconds = b.seconds AND a.sf < b.sf)
)
-- The mass between -t and t by the midpoint rule, with t = sqrt(dof) * tan(angle).
SELECT * EXCLUDE (angle),
       2 * exp(lgamma((dof + 1) / 2) - lgamma(dof / 2)) / sqrt(pi()) * angle
         * list_avg([pow(cos(angle * (i + 0.5) / 5000), dof - 1) FOR i IN range(5000)]) > 0.95 AS significant
FROM pairs
