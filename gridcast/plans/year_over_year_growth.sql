-- Monthly energy and average demand against the same month a year earlier.
WITH h AS (
  SELECT region, ts, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, demand
  FROM (
    SELECT p.region,
           CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
           CAST(SUM(r.net_demand) AS DOUBLE) AS demand
    FROM meter_readings r
    JOIN time_slots t ON t.time_id = r.time_id
    JOIN demand_points p ON p.topology_id = r.topology_id
    WHERE r.net_demand > 0 AND p.agent IS NOT NULL
      AND p.agent NOT IN (SELECT agent FROM excluded_agents)
    GROUP BY p.region, t.day, t.hour_ending
  ) s
),
m AS (
  SELECT region, CAST(date_trunc('month', ts) AS DATE) AS month, SUM(demand) AS energy,
         SUM(demand) / COUNT(*) AS avg_demand
  FROM h GROUP BY 1, 2
)
SELECT a.region, a.month, a.energy, b.energy AS prior_energy, a.avg_demand / b.avg_demand - 1 AS growth
FROM m a JOIN m b ON a.region = b.region AND b.month = CAST(a.month - INTERVAL 1 YEAR AS DATE)
