-- Current reading per meter and hour: latest load wins, then larger value (NULL lowest).
WITH v AS (SELECT DISTINCT time_id, topology_id, meter_id, net_demand, loaded_at FROM meter_readings)
SELECT meter_id, time_id, topology_id, net_demand, loaded_at, versions FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY meter_id, time_id) AS versions,
         row_number() OVER (PARTITION BY meter_id, time_id
                            ORDER BY loaded_at DESC, net_demand DESC NULLS LAST, topology_id DESC) AS rn
  FROM v
) x WHERE rn = 1
