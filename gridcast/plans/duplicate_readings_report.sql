-- Meter-hours with more than one row: copies, distinct rows and values.
SELECT meter_id, time_id, COUNT(*) AS copies,
       COUNT(DISTINCT (time_id, topology_id, meter_id, net_demand, loaded_at)) AS distinct_rows,
       COUNT(DISTINCT net_demand) + MAX(CASE WHEN net_demand IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       MIN(loaded_at) AS first_loaded, MAX(loaded_at) AS last_loaded,
       COUNT(DISTINCT net_demand) + MAX(CASE WHEN net_demand IS NULL THEN 1 ELSE 0 END) > 1 AS conflict
FROM meter_readings GROUP BY meter_id, time_id HAVING COUNT(*) > 1
