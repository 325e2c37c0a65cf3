-- weekly_balance_trend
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
), weeks AS (
  SELECT s.serialnumber,
         CAST(date_trunc('week', make_timestamp(s.sensorreadingtime * 1000)) AS DATE) AS week_start,
         count(*) AS n_rows, avg(s.distancefromobject) AS avg_distance,
         sqrt(avg(CASE WHEN a.x IS NOT NULL AND a.y IS NOT NULL AND a.z IS NOT NULL
                       THEN CAST(a.x AS DOUBLE) * a.x + CAST(a.y AS DOUBLE) * a.y + CAST(a.z AS DOUBLE) * a.z END)) AS rms_accel
  FROM step_trainer_trusted s
  JOIN owners o ON s.serialnumber = o.owner_serial
  JOIN accelerometer_trusted a ON a."user" = o.owner_email AND a."timestamp" = s.sensorreadingtime
  GROUP BY 1, 2
)
SELECT *, rms_accel / nullif(lag(rms_accel) OVER (PARTITION BY serialnumber ORDER BY week_start), 0) AS rms_ratio
FROM weeks
