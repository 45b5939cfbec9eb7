-- The ten demand points with the most positive energy per region.
WITH pr AS (
  SELECT r.*, t.day, t.hour_ending, p.region, p.agent
  FROM meter_readings r
  JOIN time_slots t ON t.time_id = r.time_id
  JOIN demand_points p ON p.topology_id = r.topology_id
)
SELECT region, CAST(rk AS INTEGER) AS rank, topology_id, agent, energy FROM (
  SELECT region, topology_id, agent, CAST(SUM(net_demand) AS DOUBLE) AS energy,
         row_number() OVER (PARTITION BY region ORDER BY SUM(net_demand) DESC, topology_id) AS rk
  FROM pr WHERE net_demand > 0 GROUP BY region, topology_id, agent
) x WHERE rk <= 10
