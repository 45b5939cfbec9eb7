-- Every meter's hours between its first and last current reading, gaps filled with medians.
WITH cur AS (
  SELECT * FROM (
    SELECT r.*, t.day, t.hour_ending, row_number() OVER (
      PARTITION BY meter_id, r.time_id ORDER BY loaded_at DESC, net_demand DESC NULLS LAST) AS rn
    FROM meter_readings r JOIN time_slots t ON t.time_id = r.time_id) x WHERE rn = 1
),
hours AS (SELECT * FROM time_slots WHERE time_id IN (SELECT time_id FROM cur)),
spans AS (SELECT meter_id, min(time_id) AS lo, max(time_id) AS hi FROM cur GROUP BY 1),
grid AS (
  SELECT s.meter_id, h.time_id, h.day, h.hour_ending, c.net_demand
  FROM spans s JOIN hours h ON h.time_id BETWEEN s.lo AND s.hi
  LEFT JOIN cur c ON c.meter_id = s.meter_id AND c.time_id = h.time_id
),
week AS (
  SELECT meter_id, isodow(day) AS dow, hour_ending, median(CAST(net_demand AS DOUBLE)) AS m
  FROM cur WHERE net_demand IS NOT NULL GROUP BY 1, 2, 3
),
hour AS (
  SELECT meter_id, hour_ending, median(CAST(net_demand AS DOUBLE)) AS m
  FROM cur WHERE net_demand IS NOT NULL GROUP BY 1, 2
)
SELECT g.meter_id, g.time_id,
       CAST(g.day AS TIMESTAMP) + CAST(g.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
       COALESCE(CAST(g.net_demand AS DOUBLE), w.m, a.m) AS net_demand,
       g.net_demand IS NULL AS estimated
FROM grid g
LEFT JOIN week w ON w.meter_id = g.meter_id AND w.dow = isodow(g.day) AND w.hour_ending = g.hour_ending
LEFT JOIN hour a ON a.meter_id = g.meter_id AND a.hour_ending = g.hour_ending
