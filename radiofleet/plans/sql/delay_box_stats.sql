WITH boxed AS (
    SELECT spreading_factor, delay_ms, quantile_cont(delay_ms, 0.25) OVER label AS q1,
           quantile_cont(delay_ms, 0.75) OVER label AS q3,
           delay_ms BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM delays
    WHERE spreading_factor <> ''
    WINDOW label AS (PARTITION BY spreading_factor)
)
SELECT spreading_factor, count(*) AS n, least(min(delay_ms) FILTER (inside), q1) / 1000 AS whisker_low_s,
       q1 / 1000 AS q1_s, median(delay_ms) / 1000 AS median_s, q3 / 1000 AS q3_s,
       greatest(max(delay_ms) FILTER (inside), q3) / 1000 AS whisker_high_s, count(*) FILTER (NOT inside) AS outliers
FROM boxed
GROUP BY spreading_factor, q1, q3
