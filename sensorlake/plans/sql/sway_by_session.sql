WITH trusted AS (
    SELECT email FROM customer_landing WHERE sharewithresearchasofdate <> 0
),
points AS (
    SELECT "user", "timestamp" AS t, avg(x::DOUBLE) AS x, avg(y::DOUBLE) AS y
    FROM (
        SELECT DISTINCT "user", "timestamp", x, y FROM accelerometer_landing
        WHERE "user" IN (SELECT email FROM trusted WHERE email IS NOT NULL)
          AND "timestamp" IS NOT NULL AND isfinite(x) AND isfinite(y)
    )
    GROUP BY ALL
),
steps AS (
    SELECT *, lag(t) OVER w AS before, sqrt((x - lag(x) OVER w) ** 2 + (y - lag(y) OVER w) ** 2) AS step
    FROM points WINDOW w AS (PARTITION BY "user" ORDER BY t)
),
sessions AS (
    SELECT *, before IS NULL OR t - before > 60000 AS opens,
           sum((before IS NULL OR t - before > 60000)::INT) OVER (PARTITION BY "user" ORDER BY t) AS session
    FROM steps
),
measured AS (
    SELECT "user", min(t) AS session_start, count(*) AS n_points,
           sum(CASE WHEN opens THEN 0.0 ELSE step END) AS path_length,
           CASE WHEN count(*) >= 3
                THEN pi() * 5.991 * sqrt(greatest(var_samp(x) * var_samp(y) - covar_samp(x, y) ** 2, 0)) END AS area
    FROM sessions GROUP BY "user", session
)
SELECT "user", session_start, n_points, path_length, CASE WHEN area < 0.000001 THEN 0 ELSE area END AS ellipse_area
FROM measured
