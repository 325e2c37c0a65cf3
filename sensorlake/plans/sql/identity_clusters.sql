-- identity_clusters
WITH RECURSIVE links AS (
  SELECT DISTINCT serialnumber AS s, email AS e FROM customer_landing
  WHERE serialnumber IS NOT NULL AND email IS NOT NULL
), adjacent AS (
  SELECT DISTINCT a.s AS s1, b.s AS s2 FROM links a JOIN links b ON a.e = b.e
), reach(s1, s2) AS (
  SELECT s1, s2 FROM adjacent
  UNION
  SELECT r.s1, a.s2 FROM reach r JOIN adjacent a ON r.s2 = a.s1
), nodes AS (
  SELECT DISTINCT serialnumber AS s FROM customer_landing WHERE serialnumber IS NOT NULL
)
SELECT n.s AS serialnumber, coalesce(min(r.s2), n.s) AS cluster_id,
       greatest(count(DISTINCT r.s2), 1) AS cluster_size
FROM nodes n LEFT JOIN reach r ON r.s1 = n.s
GROUP BY n.s
