-- Each agent's share of its region's positive energy per year.
WITH pr AS (
  SELECT r.*, t.day, t.hour_ending, p.region, p.agent
  FROM meter_readings r
  JOIN time_slots t ON t.time_id = r.time_id
  JOIN demand_points p ON p.topology_id = r.topology_id
),
a AS (SELECT region, CAST(year(day) AS INTEGER) AS year, agent, SUM(net_demand) AS e
      FROM pr WHERE net_demand > 0 GROUP BY 1, 2, 3)
SELECT region, year, agent, CAST(e AS DOUBLE) AS energy,
       CAST(e AS DOUBLE) / CAST(SUM(e) OVER (PARTITION BY region, year) AS DOUBLE) AS share
FROM a
