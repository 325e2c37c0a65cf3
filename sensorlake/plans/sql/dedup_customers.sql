-- dedup_customers
-- Latest version per serial; remaining ties go to the greatest other columns in table order.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY serialnumber
    ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate DESC NULLS LAST,
             sharewithpublicasofdate DESC NULLS LAST, birthday DESC NULLS LAST,
             registrationdate DESC NULLS LAST, customername DESC NULLS LAST, email DESC NULLS LAST,
             phone DESC NULLS LAST, sharewithfriendsasofdate DESC NULLS LAST) AS rn
  FROM customer_landing WHERE serialnumber IS NOT NULL
)
SELECT serialnumber, sharewithpublicasofdate, birthday, registrationdate, sharewithresearchasofdate,
       customername, email, lastupdatedate, phone, sharewithfriendsasofdate
FROM ranked WHERE rn = 1
UNION ALL
SELECT serialnumber, sharewithpublicasofdate, birthday, registrationdate, sharewithresearchasofdate,
       customername, email, lastupdatedate, phone, sharewithfriendsasofdate
FROM customer_landing WHERE serialnumber IS NULL
