-- clean_training_table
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
), machine_learning_curated AS (
  SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."timestamp", a.x, a.y, a.z
  FROM step_trainer_trusted s JOIN accelerometer_trusted a ON s.sensorreadingtime = a."timestamp"
), owners AS (
  SELECT DISTINCT serialnumber AS owner_serial, email AS owner_email FROM customer_curated
  WHERE serialnumber IS NOT NULL AND email IS NOT NULL
), aligned AS (
  SELECT s.sensorreadingtime, s.serialnumber, s.distancefromobject, a."timestamp", a.x, a.y, a.z
  FROM step_trainer_trusted s
  JOIN owners o ON s.serialnumber = o.owner_serial
  JOIN accelerometer_trusted a ON a."user" = o.owner_email AND a."timestamp" = s.sensorreadingtime
),
ranked AS (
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
)
SELECT d.sensorreadingtime, d.serialnumber, d.distancefromobject, p."timestamp", p.x, p.y, p.z
FROM device d JOIN clean_owners o ON d.serialnumber = o.owner_serial
JOIN phone p ON p."user" = o.owner_email AND p."timestamp" = d.sensorreadingtime
