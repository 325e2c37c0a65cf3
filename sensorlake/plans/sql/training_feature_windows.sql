-- training_feature_windows
WITH RECURSIVE ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY serialnumber
    ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate DESC NULLS LAST) AS rn
  FROM customer_landing WHERE serialnumber IS NOT NULL
), latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1)
, phone AS (
  SELECT DISTINCT "user", "timestamp", x, y, z FROM accelerometer_landing
  WHERE "user" IN (SELECT email FROM latest WHERE sharewithresearchasofdate <> 0 AND email IS NOT NULL)
), clean_owners AS (
  SELECT DISTINCT serialnumber AS owner_serial, email AS owner_email FROM latest
  WHERE sharewithresearchasofdate <> 0 AND serialnumber IS NOT NULL AND email IS NOT NULL
    AND email IN (SELECT "user" FROM phone)
), device AS (
  SELECT sensorreadingtime, serialnumber, min(distancefromobject) AS distancefromobject FROM step_trainer_landing
  WHERE serialnumber IS NOT NULL AND sensorreadingtime IS NOT NULL GROUP BY 1, 2
), clean AS (
  SELECT d.serialnumber, d.sensorreadingtime AS t, d.distancefromobject::DOUBLE AS distance, p.x::DOUBLE AS x, p.y::DOUBLE AS y, p.z::DOUBLE AS z
  FROM device d JOIN clean_owners o ON d.serialnumber = o.owner_serial
  JOIN phone p ON p."user" = o.owner_email AND p."timestamp" = d.sensorreadingtime
  WHERE d.distancefromobject IS NOT NULL AND NOT isnan(p.x) AND NOT isnan(p.y) AND NOT isnan(p.z)
), windowed AS (
  SELECT *, unnest([t - (t % 2500 + 2500) % 2500, t - (t % 2500 + 2500) % 2500 - 2500]) AS window_start FROM clean
), links AS (
  SELECT DISTINCT serialnumber AS s, email AS e FROM customer_landing WHERE serialnumber IS NOT NULL AND email IS NOT NULL
), adjacent AS (
  SELECT DISTINCT a.s AS s1, b.s AS s2 FROM links a JOIN links b ON a.e = b.e
), reach(s1, s2) AS (
  SELECT s1, s2 FROM adjacent UNION SELECT r.s1, a.s2 FROM reach r JOIN adjacent a ON r.s2 = a.s1
), clusters AS (
  SELECT s1, ('0x' || substr(sha256(min(s2)), 1, 8))::BIGINT % 10 AS digit FROM reach GROUP BY s1
)
SELECT serialnumber, window_start, count(*) AS n_rows,
       avg(distance) AS avg_distance, avg(x) AS avg_x, avg(y) AS avg_y, avg(z) AS avg_z,
       CASE WHEN stddev_pop(distance) < 1e-6 THEN 0 ELSE stddev_pop(distance) END AS std_distance,
       CASE WHEN stddev_pop(x) < 1e-6 THEN 0 ELSE stddev_pop(x) END AS std_x,
       CASE WHEN stddev_pop(y) < 1e-6 THEN 0 ELSE stddev_pop(y) END AS std_y,
       CASE WHEN stddev_pop(z) < 1e-6 THEN 0 ELSE stddev_pop(z) END AS std_z,
       CASE WHEN digit < 2 THEN 'test' ELSE 'train' END AS data_set
FROM windowed JOIN clusters ON s1 = serialnumber
GROUP BY serialnumber, window_start, digit
