-- Mean demand at each lockdown weight against the same weeks a year before.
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
reg AS (
  SELECT day, SUM(w) AS regime FROM (
    SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day, w
    FROM (VALUES (DATE '2020-03-20', DATE '2020-05-05', 1.0),
                 (DATE '2020-05-06', DATE '2020-05-25', 0.8),
                 (DATE '2020-05-26', DATE '2020-11-01', 0.5)) r(s, e, w)
  ) x GROUP BY day
),
d AS (SELECT region, regime, AVG(demand) AS avg_during FROM h JOIN reg USING (day) GROUP BY 1, 2),
b AS (SELECT region, regime, AVG(demand) AS avg_before FROM h
      JOIN reg ON reg.day = CAST(h.day + INTERVAL 364 DAY AS DATE) GROUP BY 1, 2)
SELECT region, CAST(regime AS DOUBLE) AS regime, avg_during, avg_before, avg_during / avg_before - 1 AS change
FROM d JOIN b USING (region, regime)
