-- accelerometer_landing_to_trusted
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
)
SELECT "user", "timestamp", x, y, z FROM accelerometer_trusted
