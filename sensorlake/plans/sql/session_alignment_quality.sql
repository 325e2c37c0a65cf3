-- session_alignment_quality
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
r AS (SELECT "user" AS k, "timestamp" AS t FROM accelerometer_trusted WHERE "timestamp" IS NOT NULL
), g AS (
  SELECT *, CASE WHEN lag(t) OVER (PARTITION BY k ORDER BY t) IS NULL
                   OR t - lag(t) OVER (PARTITION BY k ORDER BY t) > 60000 THEN 1 ELSE 0 END AS s FROM r
), h AS (SELECT *, sum(s) OVER (PARTITION BY k ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM g
), device_times AS (
  SELECT DISTINCT o.owner_email AS e, s.sensorreadingtime AS t
  FROM step_trainer_trusted s JOIN owners o ON s.serialnumber = o.owner_serial
  WHERE s.sensorreadingtime IS NOT NULL
)
SELECT h.k AS "user", min(h.t) AS session_start, max(h.t) AS session_end, count(*) AS n_readings,
       count_if(d.e IS NOT NULL) AS n_aligned, count_if(d.e IS NOT NULL) / count(*) AS aligned_rate
FROM h LEFT JOIN device_times d ON d.e = h.k AND d.t = h.t
GROUP BY h.k, h.sid
