-- readings_under_consent
WITH readings AS (
  SELECT row_number() OVER () AS id, * FROM accelerometer_landing
), candidates AS (
  SELECT r.*, c.sharewithresearchasofdate AS consent_date,
         row_number() OVER (PARTITION BY r.id
           ORDER BY c.lastupdatedate DESC, c.sharewithresearchasofdate DESC NULLS LAST) AS nth
  FROM readings r JOIN customer_landing c ON c.email = r."user" AND c.lastupdatedate <= r."timestamp"
)
SELECT "user", "timestamp", x, y, z, consent_date FROM candidates
WHERE nth = 1 AND consent_date <> 0 AND consent_date <= "timestamp"
