-- Hourly regional demand over the history window (as_of 2022-01-01, 1095 days),
-- positive readings only, leaving out NULL and excluded agents.
SELECT region, ts, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, demand
FROM (
  SELECT p.region,
         CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
         CAST(SUM(r.net_demand) AS DOUBLE) AS demand
  FROM meter_readings r
  JOIN time_slots t ON t.time_id = r.time_id
  JOIN demand_points p ON p.topology_id = r.topology_id
  WHERE t.day >= DATE '2019-01-02'
    AND r.net_demand > 0
    AND p.agent IS NOT NULL
    AND p.agent NOT IN (SELECT agent FROM excluded_agents)
  GROUP BY p.region, t.day, t.hour_ending
) s
