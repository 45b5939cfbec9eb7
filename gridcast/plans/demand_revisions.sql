-- Daily regional energy as known 1, 7 and 30 days after the day, and as known now.
WITH r AS (
  SELECT m.*, t.day, epoch_us(m.loaded_at) AS us
  FROM meter_readings m JOIN time_slots t ON t.time_id = m.time_id
),
states AS (
  SELECT n, r.* FROM r, (VALUES (1), (7), (30), (100000)) AS s(n)
  WHERE us < epoch_us(CAST(day AS TIMESTAMP)) + (n + 1) * 86400000000
),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY n, meter_id, time_id
                                 ORDER BY us DESC, net_demand DESC NULLS LAST, topology_id DESC) AS rn
    FROM states) x WHERE rn = 1
)
SELECT p.region, c.day,
       CAST(SUM(c.net_demand) FILTER (WHERE n = 1) AS DOUBLE) AS energy_1d,
       CAST(SUM(c.net_demand) FILTER (WHERE n = 7) AS DOUBLE) AS energy_7d,
       CAST(SUM(c.net_demand) FILTER (WHERE n = 30) AS DOUBLE) AS energy_30d,
       CAST(SUM(c.net_demand) FILTER (WHERE n = 100000) AS DOUBLE) AS energy_final
FROM cur c JOIN demand_points p ON p.topology_id = c.topology_id
WHERE c.net_demand > 0 AND p.agent IS NOT NULL AND p.agent NOT IN (SELECT agent FROM excluded_agents)
GROUP BY 1, 2
