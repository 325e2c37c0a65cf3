-- release_pii_audit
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
released_customers AS (
  SELECT CASE WHEN serialnumber IS NOT NULL THEN sha256('lake-secret' || serialnumber) END AS serial_token,
         sharewithpublicasofdate, registrationdate, sharewithresearchasofdate, lastupdatedate, sharewithfriendsasofdate
  FROM customer_curated
), released_training AS (
  SELECT sensorreadingtime, CASE WHEN serialnumber IS NOT NULL THEN sha256('lake-secret' || serialnumber) END AS serial_token,
         distancefromobject, "timestamp", x, y, z
  FROM machine_learning_curated
), pii AS (
  SELECT email AS v FROM customer_landing WHERE email IS NOT NULL
  UNION SELECT phone FROM customer_landing WHERE phone IS NOT NULL
  UNION SELECT customername FROM customer_landing WHERE customername IS NOT NULL
  UNION SELECT serialnumber FROM customer_landing WHERE serialnumber IS NOT NULL
)
SELECT 'deidentify_customers' AS table_name, 'serial_token' AS column_name, count_if(CAST("serial_token" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_customers
UNION ALL
SELECT 'deidentify_customers' AS table_name, 'sharewithpublicasofdate' AS column_name, count_if(CAST("sharewithpublicasofdate" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_customers
UNION ALL
SELECT 'deidentify_customers' AS table_name, 'registrationdate' AS column_name, count_if(CAST("registrationdate" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_customers
UNION ALL
SELECT 'deidentify_customers' AS table_name, 'sharewithresearchasofdate' AS column_name, count_if(CAST("sharewithresearchasofdate" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_customers
UNION ALL
SELECT 'deidentify_customers' AS table_name, 'lastupdatedate' AS column_name, count_if(CAST("lastupdatedate" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_customers
UNION ALL
SELECT 'deidentify_customers' AS table_name, 'sharewithfriendsasofdate' AS column_name, count_if(CAST("sharewithfriendsasofdate" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_customers
UNION ALL
SELECT 'training_table_release' AS table_name, 'sensorreadingtime' AS column_name, count_if(CAST("sensorreadingtime" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
UNION ALL
SELECT 'training_table_release' AS table_name, 'serial_token' AS column_name, count_if(CAST("serial_token" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
UNION ALL
SELECT 'training_table_release' AS table_name, 'distancefromobject' AS column_name, count_if(CAST("distancefromobject" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
UNION ALL
SELECT 'training_table_release' AS table_name, 'timestamp' AS column_name, count_if(CAST("timestamp" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
UNION ALL
SELECT 'training_table_release' AS table_name, 'x' AS column_name, count_if(CAST("x" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
UNION ALL
SELECT 'training_table_release' AS table_name, 'y' AS column_name, count_if(CAST("y" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
UNION ALL
SELECT 'training_table_release' AS table_name, 'z' AS column_name, count_if(CAST("z" AS VARCHAR) IN (SELECT v FROM pii)) AS n_pii_values FROM released_training
