-- Steepest hour-to-hour rise and fall per region and day.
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
r AS (
  SELECT a.region, a.ts, a.day, a.demand - b.demand AS ramp
  FROM h a JOIN h b ON a.region = b.region AND b.ts = a.ts - INTERVAL 1 HOUR
)
SELECT region, day, MAX(ramp) AS max_up, MIN(ramp) AS max_down,
       arg_min(ts, (-ramp, ts)) AS up_ts
FROM r GROUP BY region, day
