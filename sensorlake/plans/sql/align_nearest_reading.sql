-- align_nearest_reading
WITH customer_trusted AS (
  SELECT * FROM customer_landing WHERE sharewithresearchasofdate <> 0
), accelerometer_trusted AS (
  SELECT * FROM accelerometer_landing
  WHERE "user" IN (SELECT email FROM customer_trusted WHERE email IS NOT NULL)
), customer_curated AS (
  SELECT * FROM customer_trusted
  WHERE email IN (SELECT "user" FROM accelerometer_landing WHERE "user" IS NOT NULL)
), step_trainer_trusted AS (
  SELECT * FROM step_trainer_landing
  WHERE serialnumber IN (SELECT serialnumber FROM customer_curated WHERE serialnumber IS NOT NULL)
), owners AS (
  SELECT DISTINCT serialnumber AS owner_serial, email AS owner_email FROM customer_curated
  WHERE serialnumber IS NOT NULL AND email IS NOT NULL
), readings AS (
  SELECT row_number() OVER () AS id, * FROM step_trainer_trusted
), candidates AS (
  SELECT r.id, a."timestamp", a.x, a.y, a.z, a."timestamp" - r.sensorreadingtime AS offset_ms,
         row_number() OVER (PARTITION BY r.id
           ORDER BY abs(a."timestamp" - r.sensorreadingtime), a."timestamp",
                    a.x NULLS FIRST, a.y NULLS FIRST, a.z NULLS FIRST) AS nth
  FROM readings r JOIN owners o ON r.serialnumber = o.owner_serial
  JOIN accelerometer_trusted a ON a."user" = o.owner_email
   AND a."timestamp" BETWEEN r.sensorreadingtime - 250 AND r.sensorreadingtime + 250
)
SELECT r.sensorreadingtime, r.serialnumber, r.distancefromobject, c."timestamp", c.x, c.y, c.z, c.offset_ms
FROM readings r LEFT JOIN candidates c ON r.id = c.id AND c.nth = 1
