-- Demand points with negative net readings and how much they export.
WITH pr AS (
  SELECT r.*, t.day, t.hour_ending, p.region, p.agent
  FROM meter_readings r
  JOIN time_slots t ON t.time_id = r.time_id
  JOIN demand_points p ON p.topology_id = r.topology_id
)
SELECT topology_id, region, agent, COUNT(*) AS hours,
       COUNT(*) FILTER (WHERE net_demand < 0) AS negative_hours,
       COUNT(*) FILTER (WHERE net_demand < 0) / COUNT(*) AS negative_share,
       CAST(-SUM(net_demand) FILTER (WHERE net_demand < 0) AS DOUBLE) AS exported
FROM pr WHERE net_demand IS NOT NULL
GROUP BY 1, 2, 3 HAVING COUNT(*) FILTER (WHERE net_demand < 0) > 0
