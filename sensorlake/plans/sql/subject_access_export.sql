-- subject_access_export
WITH people AS (
  SELECT DISTINCT email FROM customer_landing WHERE email IS NOT NULL
), owners AS (
  SELECT serialnumber, min(email) AS email FROM customer_landing
  WHERE serialnumber IS NOT NULL AND email IS NOT NULL GROUP BY serialnumber HAVING count(DISTINCT email) = 1
), held AS (
  SELECT email, 'customer_landing' AS table_name, lastupdatedate AS t FROM customer_landing
  UNION ALL SELECT "user", 'accelerometer_landing', "timestamp" FROM accelerometer_landing
  UNION ALL SELECT o.email, 'step_trainer_landing', s.sensorreadingtime FROM step_trainer_landing s JOIN owners o USING (serialnumber)
)
SELECT p.email, n.table_name, count(h.table_name) AS n_rows, min(h.t) AS first_time, max(h.t) AS last_time
FROM people p CROSS JOIN (VALUES ('customer_landing'), ('accelerometer_landing'), ('step_trainer_landing')) n(table_name)
LEFT JOIN held h ON h.email = p.email AND h.table_name = n.table_name
GROUP BY ALL
