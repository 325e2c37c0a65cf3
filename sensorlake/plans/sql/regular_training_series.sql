WITH trusted AS (
    SELECT * FROM customer_landing WHERE sharewithresearchasofdate <> 0
),
owners AS (
    SELECT DISTINCT serialnumber, email FROM trusted
    WHERE serialnumber IS NOT NULL AND email IN (SELECT "user" FROM accelerometer_landing WHERE "user" IS NOT NULL)
),
curated AS (
    SELECT serialnumber FROM trusted
    WHERE serialnumber IS NOT NULL AND email IN (SELECT "user" FROM accelerometer_landing WHERE "user" IS NOT NULL)
),
device AS (
    SELECT serialnumber, t, avg(d) AS d,
           lead(t) OVER (PARTITION BY serialnumber ORDER BY t) AS t2, lead(avg(d)) OVER (PARTITION BY serialnumber ORDER BY t) AS d2
    FROM (
        SELECT DISTINCT serialnumber, sensorreadingtime AS t, distancefromobject AS d FROM step_trainer_landing
        WHERE serialnumber IN (SELECT serialnumber FROM curated) AND sensorreadingtime IS NOT NULL AND distancefromobject IS NOT NULL
    )
    GROUP BY serialnumber, t
),
phone AS (
    SELECT "user", t, avg(x) AS x, avg(y) AS y, avg(z) AS z, lead(t) OVER w AS t2,
           lead(avg(x)) OVER w AS x2, lead(avg(y)) OVER w AS y2, lead(avg(z)) OVER w AS z2
    FROM (
        SELECT DISTINCT "user", "timestamp" AS t, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM accelerometer_landing
        WHERE "user" IN (SELECT email FROM trusted WHERE email IS NOT NULL) AND "timestamp" IS NOT NULL
          AND x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL AND NOT (isnan(x) OR isnan(y) OR isnan(z))
    )
    GROUP BY "user", t WINDOW w AS (PARTITION BY "user" ORDER BY t)
),
device_grid AS (
    SELECT serialnumber, g, CASE WHEN g = t THEN d ELSE d + (d2 - d) * (g - t) / (t2 - t) END AS d
    FROM (SELECT *, unnest(generate_series(((t + 99) // 100) * 100, CASE WHEN t2 - t <= 1000 THEN t2 - 1 ELSE t END, 100)) AS g FROM device)
),
phone_grid AS (
    SELECT "user", g, CASE WHEN g = t THEN x ELSE x + (x2 - x) * (g - t) / (t2 - t) END AS x,
           CASE WHEN g = t THEN y ELSE y + (y2 - y) * (g - t) / (t2 - t) END AS y,
           CASE WHEN g = t THEN z ELSE z + (z2 - z) * (g - t) / (t2 - t) END AS z
    FROM (SELECT *, unnest(generate_series(((t + 99) // 100) * 100, CASE WHEN t2 - t <= 1000 THEN t2 - 1 ELSE t END, 100)) AS g FROM phone)
)
SELECT o.serialnumber, a.g AS reading_time, a.d AS distance, b.x, b.y, b.z
FROM device_grid a JOIN owners o USING (serialnumber) JOIN phone_grid b ON b."user" = o.email AND b.g = a.g
