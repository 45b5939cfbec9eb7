-- Reporting meters, points and readings per region and month.
WITH pr AS (
  SELECT r.*, t.day, t.hour_ending, p.region, p.agent
  FROM meter_readings r
  JOIN time_slots t ON t.time_id = r.time_id
  JOIN demand_points p ON p.topology_id = r.topology_id
)
SELECT region, CAST(date_trunc('month', day) AS DATE) AS month,
       COUNT(DISTINCT meter_id) AS meters, COUNT(DISTINCT topology_id) AS points, COUNT(*) AS rows
FROM pr GROUP BY 1, 2
