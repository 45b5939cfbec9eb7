-- Readings per UTC load day and ingest outcome (valid, or the first failing check
-- among NULL value, unknown hour, unknown point), with meters and share of the day.
WITH c AS (
  SELECT CAST(timezone('UTC', r.loaded_at) AS DATE) AS load_day, r.meter_id,
         CASE WHEN r.net_demand IS NULL THEN 'null_demand'
              WHEN t.time_id IS NULL THEN 'unknown_time'
              WHEN p.topology_id IS NULL THEN 'unknown_point'
              ELSE 'valid' END AS status
  FROM meter_readings r
  LEFT JOIN time_slots t ON t.time_id = r.time_id
  LEFT JOIN demand_points p ON p.topology_id = r.topology_id
)
SELECT load_day, status, count(*) AS rows, count(DISTINCT meter_id) AS meters,
       count(*) / sum(count(*)) OVER (PARTITION BY load_day) AS day_share
FROM c GROUP BY load_day, status
