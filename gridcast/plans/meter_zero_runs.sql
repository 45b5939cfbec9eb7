-- Runs of three or more consecutive reported hours whose current value is 0 or NULL.
WITH v AS (SELECT DISTINCT * FROM meter_readings),
cur AS (
  SELECT meter_id, time_id, net_demand FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, time_id
                                 ORDER BY loaded_at DESC, net_demand DESC NULLS LAST, topology_id DESC) AS rn
    FROM v) x WHERE rn = 1
), dead AS (
  SELECT c.meter_id, c.time_id FROM cur c JOIN time_slots t USING (time_id)
  WHERE c.net_demand IS NULL OR c.net_demand = 0
), g AS (
  SELECT meter_id, time_id, time_id - row_number() OVER (PARTITION BY meter_id ORDER BY time_id) AS grp FROM dead
)
SELECT meter_id, MIN(time_id) AS run_start, MAX(time_id) AS run_end, COUNT(*) AS hours
FROM g GROUP BY meter_id, grp HAVING COUNT(*) >= 3
