-- Cleaned point names (NFC, trimmed, single spaces, upper case) and their collisions.
WITH c AS (
  SELECT topology_id, region,
         upper(trim(regexp_replace(nfc_normalize(point_name), '\s+', ' ', 'g'))) AS clean_name
  FROM demand_points
)
SELECT topology_id, region, clean_name, COUNT(*) OVER (PARTITION BY clean_name) AS same_name FROM c
