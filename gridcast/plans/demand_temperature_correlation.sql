-- Pearson correlation of hourly demand and temperature per region and month.
WITH h AS (
  SELECT region, ts, demand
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
w AS (
  SELECT rs.region, o.obs_ts AS ts, o.temp
  FROM region_stations rs
  JOIN stations s ON s.station_id = rs.station_id
  JOIN weather_obs o ON starts_with(o.source_file, replace(s.station_name, ' ', ''))
  WHERE o.temp IS NOT NULL AND o.temp <> 999.9
),
j AS (SELECT h.region, h.ts, h.demand, w.temp FROM h JOIN w USING (region, ts))
SELECT region, CAST(date_trunc('month', ts) AS DATE) AS month, COUNT(*) AS n,
       CASE WHEN var_pop(demand) > 0 AND var_pop(temp) > 0 THEN corr(demand, temp) END AS corr
FROM j GROUP BY 1, 2 HAVING COUNT(*) >= 3
