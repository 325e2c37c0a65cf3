-- audit_nulls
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
SELECT 'customer_landing' AS table_name, 'serialnumber' AS column_name, count(*) AS n_rows, count_if("serialnumber" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'sharewithpublicasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithpublicasofdate" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'birthday' AS column_name, count(*) AS n_rows, count_if("birthday" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'registrationdate' AS column_name, count(*) AS n_rows, count_if("registrationdate" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'sharewithresearchasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithresearchasofdate" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'customername' AS column_name, count(*) AS n_rows, count_if("customername" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'email' AS column_name, count(*) AS n_rows, count_if("email" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'lastupdatedate' AS column_name, count(*) AS n_rows, count_if("lastupdatedate" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'phone' AS column_name, count(*) AS n_rows, count_if("phone" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'customer_landing' AS table_name, 'sharewithfriendsasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithfriendsasofdate" IS NULL) AS n_null FROM customer_landing
UNION ALL
SELECT 'accelerometer_landing' AS table_name, 'user' AS column_name, count(*) AS n_rows, count_if("user" IS NULL) AS n_null FROM accelerometer_landing
UNION ALL
SELECT 'accelerometer_landing' AS table_name, 'timestamp' AS column_name, count(*) AS n_rows, count_if("timestamp" IS NULL) AS n_null FROM accelerometer_landing
UNION ALL
SELECT 'accelerometer_landing' AS table_name, 'x' AS column_name, count(*) AS n_rows, count_if("x" IS NULL) AS n_null FROM accelerometer_landing
UNION ALL
SELECT 'accelerometer_landing' AS table_name, 'y' AS column_name, count(*) AS n_rows, count_if("y" IS NULL) AS n_null FROM accelerometer_landing
UNION ALL
SELECT 'accelerometer_landing' AS table_name, 'z' AS column_name, count(*) AS n_rows, count_if("z" IS NULL) AS n_null FROM accelerometer_landing
UNION ALL
SELECT 'step_trainer_landing' AS table_name, 'sensorreadingtime' AS column_name, count(*) AS n_rows, count_if("sensorreadingtime" IS NULL) AS n_null FROM step_trainer_landing
UNION ALL
SELECT 'step_trainer_landing' AS table_name, 'serialnumber' AS column_name, count(*) AS n_rows, count_if("serialnumber" IS NULL) AS n_null FROM step_trainer_landing
UNION ALL
SELECT 'step_trainer_landing' AS table_name, 'distancefromobject' AS column_name, count(*) AS n_rows, count_if("distancefromobject" IS NULL) AS n_null FROM step_trainer_landing
UNION ALL
SELECT 'customer_trusted' AS table_name, 'serialnumber' AS column_name, count(*) AS n_rows, count_if("serialnumber" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'sharewithpublicasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithpublicasofdate" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'birthday' AS column_name, count(*) AS n_rows, count_if("birthday" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'registrationdate' AS column_name, count(*) AS n_rows, count_if("registrationdate" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'sharewithresearchasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithresearchasofdate" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'customername' AS column_name, count(*) AS n_rows, count_if("customername" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'email' AS column_name, count(*) AS n_rows, count_if("email" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'lastupdatedate' AS column_name, count(*) AS n_rows, count_if("lastupdatedate" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'phone' AS column_name, count(*) AS n_rows, count_if("phone" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'customer_trusted' AS table_name, 'sharewithfriendsasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithfriendsasofdate" IS NULL) AS n_null FROM customer_trusted
UNION ALL
SELECT 'accelerometer_trusted' AS table_name, 'user' AS column_name, count(*) AS n_rows, count_if("user" IS NULL) AS n_null FROM accelerometer_trusted
UNION ALL
SELECT 'accelerometer_trusted' AS table_name, 'timestamp' AS column_name, count(*) AS n_rows, count_if("timestamp" IS NULL) AS n_null FROM accelerometer_trusted
UNION ALL
SELECT 'accelerometer_trusted' AS table_name, 'x' AS column_name, count(*) AS n_rows, count_if("x" IS NULL) AS n_null FROM accelerometer_trusted
UNION ALL
SELECT 'accelerometer_trusted' AS table_name, 'y' AS column_name, count(*) AS n_rows, count_if("y" IS NULL) AS n_null FROM accelerometer_trusted
UNION ALL
SELECT 'accelerometer_trusted' AS table_name, 'z' AS column_name, count(*) AS n_rows, count_if("z" IS NULL) AS n_null FROM accelerometer_trusted
UNION ALL
SELECT 'customer_curated' AS table_name, 'serialnumber' AS column_name, count(*) AS n_rows, count_if("serialnumber" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'sharewithpublicasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithpublicasofdate" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'birthday' AS column_name, count(*) AS n_rows, count_if("birthday" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'registrationdate' AS column_name, count(*) AS n_rows, count_if("registrationdate" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'sharewithresearchasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithresearchasofdate" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'customername' AS column_name, count(*) AS n_rows, count_if("customername" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'email' AS column_name, count(*) AS n_rows, count_if("email" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'lastupdatedate' AS column_name, count(*) AS n_rows, count_if("lastupdatedate" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'phone' AS column_name, count(*) AS n_rows, count_if("phone" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'customer_curated' AS table_name, 'sharewithfriendsasofdate' AS column_name, count(*) AS n_rows, count_if("sharewithfriendsasofdate" IS NULL) AS n_null FROM customer_curated
UNION ALL
SELECT 'step_trainer_trusted' AS table_name, 'sensorreadingtime' AS column_name, count(*) AS n_rows, count_if("sensorreadingtime" IS NULL) AS n_null FROM step_trainer_trusted
UNION ALL
SELECT 'step_trainer_trusted' AS table_name, 'serialnumber' AS column_name, count(*) AS n_rows, count_if("serialnumber" IS NULL) AS n_null FROM step_trainer_trusted
UNION ALL
SELECT 'step_trainer_trusted' AS table_name, 'distancefromobject' AS column_name, count(*) AS n_rows, count_if("distancefromobject" IS NULL) AS n_null FROM step_trainer_trusted
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'sensorreadingtime' AS column_name, count(*) AS n_rows, count_if("sensorreadingtime" IS NULL) AS n_null FROM machine_learning_curated
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'serialnumber' AS column_name, count(*) AS n_rows, count_if("serialnumber" IS NULL) AS n_null FROM machine_learning_curated
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'distancefromobject' AS column_name, count(*) AS n_rows, count_if("distancefromobject" IS NULL) AS n_null FROM machine_learning_curated
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'timestamp' AS column_name, count(*) AS n_rows, count_if("timestamp" IS NULL) AS n_null FROM machine_learning_curated
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'x' AS column_name, count(*) AS n_rows, count_if("x" IS NULL) AS n_null FROM machine_learning_curated
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'y' AS column_name, count(*) AS n_rows, count_if("y" IS NULL) AS n_null FROM machine_learning_curated
UNION ALL
SELECT 'machine_learning_curated' AS table_name, 'z' AS column_name, count(*) AS n_rows, count_if("z" IS NULL) AS n_null FROM machine_learning_curated
