-- Hourly regional demand over current readings only.
WITH v AS (SELECT DISTINCT * FROM meter_readings),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, time_id
                                 ORDER BY loaded_at DESC, net_demand DESC NULLS LAST, topology_id DESC) AS rn
    FROM v) x WHERE rn = 1
)
SELECT region, ts, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, demand FROM (
  SELECT p.region,
         CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
         CAST(SUM(c.net_demand) AS DOUBLE) AS demand
  FROM cur c JOIN time_slots t ON t.time_id = c.time_id
  JOIN demand_points p ON p.topology_id = c.topology_id
  WHERE t.day >= DATE '2019-01-02' AND c.net_demand > 0 AND p.agent IS NOT NULL
    AND p.agent NOT IN (SELECT agent FROM excluded_agents)
  GROUP BY p.region, t.day, t.hour_ending
) s
