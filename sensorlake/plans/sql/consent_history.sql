-- consent_history
WITH states AS (
  SELECT serialnumber, lastupdatedate AS t, count(*) AS n,
         coalesce(max(sharewithresearchasofdate) <> 0, false) AS c
  FROM customer_landing WHERE serialnumber IS NOT NULL AND lastupdatedate IS NOT NULL
  GROUP BY serialnumber, lastupdatedate
), starts AS (
  SELECT *, c IS DISTINCT FROM lag(c) OVER (PARTITION BY serialnumber ORDER BY t) AS opens FROM states
), begun AS (
  SELECT serialnumber, t AS valid_from, c AS has_consent,
         lead(t) OVER (PARTITION BY serialnumber ORDER BY t) AS valid_to
  FROM starts WHERE opens
)
SELECT b.serialnumber, b.valid_from, b.valid_to, b.has_consent,
       (SELECT count(*) FROM customer_landing l WHERE l.serialnumber = b.serialnumber
          AND l.lastupdatedate >= b.valid_from AND (b.valid_to IS NULL OR l.lastupdatedate < b.valid_to)) AS n_records
FROM begun b
