-- Readings with an unknown hour or point, per kind and UTC load day.
WITH f AS (
  SELECT r.meter_id, CAST(timezone('UTC', r.loaded_at) AS DATE) AS load_day,
         t.time_id IS NULL AS no_time, p.topology_id IS NULL AS no_point
  FROM meter_readings r
  LEFT JOIN time_slots t ON t.time_id = r.time_id
  LEFT JOIN demand_points p ON p.topology_id = r.topology_id
), k AS (
  SELECT 'unknown_time' AS kind, load_day, meter_id FROM f WHERE no_time
  UNION ALL
  SELECT 'unknown_point' AS kind, load_day, meter_id FROM f WHERE no_point
)
SELECT kind, load_day, COUNT(*) AS rows, COUNT(DISTINCT meter_id) AS meters FROM k GROUP BY 1, 2
