-- Hourly net demand of every demand point from current readings.
WITH v AS (SELECT DISTINCT * FROM meter_readings),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, time_id
                                 ORDER BY loaded_at DESC, net_demand DESC NULLS LAST, topology_id DESC) AS rn
    FROM v) x WHERE rn = 1
)
SELECT c.topology_id, p.region,
       CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
       CAST(SUM(c.net_demand) AS DOUBLE) AS demand,
       COUNT(DISTINCT CASE WHEN c.net_demand IS NOT NULL THEN c.meter_id END) AS meters
FROM cur c JOIN time_slots t USING (time_id) JOIN demand_points p USING (topology_id)
GROUP BY 1, 2, 3
