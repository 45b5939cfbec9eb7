-- Hours far (|z| > 3) from the same hour of the previous four weeks.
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
s AS (
  SELECT a.region, a.ts, a.demand, COUNT(b.demand) AS n, AVG(b.demand) AS baseline,
         STDDEV_SAMP(b.demand) AS sd
  FROM h a JOIN h b ON a.region = b.region
   AND b.ts IN (a.ts - INTERVAL 168 HOUR, a.ts - INTERVAL 336 HOUR,
                a.ts - INTERVAL 504 HOUR, a.ts - INTERVAL 672 HOUR)
  GROUP BY a.region, a.ts, a.demand
)
SELECT region, ts, demand, baseline, (demand - baseline) / sd AS z
FROM s WHERE n >= 3 AND sd <> 0 AND abs((demand - baseline) / sd) > 3
