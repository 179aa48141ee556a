-- The 0.975 quantile of Student's t is c0 + c1 / dof + c2 / dof^2 + c3 / dof^3 in the row that covers dof.
-- Up to 300, c0 is the quantile itself, found by Newton's method on a Simpson integral of the density.
WITH RECURSIVE newton(dof, step, angle) AS (
    SELECT dof, 0, atan(1.96 / sqrt(dof)) FROM range(1, 301) AS each(dof)
    UNION ALL
    SELECT dof, step + 1,
           angle + (0.475 * sqrt(pi()) * exp(lgamma(dof / 2) - lgamma((dof + 1) / 2))
                    - angle / 1200 * list_sum([
                        pow(cos(angle * i / 400), dof - 1) * CASE WHEN i IN (0, 400) THEN 1 ELSE 2 + 2 * (i % 2) END
                        FOR i IN range(401)])) / pow(cos(angle), dof - 1)
    FROM newton
    WHERE step < 8
)
SELECT dof AS least_dof, dof AS most_dof, sqrt(dof) * tan(angle) AS c0, 0e0 AS c1, 0e0 AS c2, 0e0 AS c3
FROM newton
WHERE step = 8
UNION ALL
SELECT 301, 9223372036854775807, 1.959963984540054, 2.372271230298562, 2.822498615739611, 2.555849679507722
