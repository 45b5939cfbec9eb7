-- Errors of the same-hour-last-week forecast per region and year.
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
)
SELECT a.region, CAST(year(a.ts) AS INTEGER) AS year, COUNT(*) AS n,
       AVG(abs(a.demand - b.demand)) AS mae,
       sqrt(AVG((a.demand - b.demand) * (a.demand - b.demand))) AS rmse,
       AVG(abs(a.demand - b.demand) / a.demand) AS mape
FROM h a JOIN h b ON a.region = b.region AND b.ts = a.ts - INTERVAL 168 HOUR
GROUP BY 1, 2
