-- Valid readings (value present, known hour and point) with timestamp and region.
SELECT r.time_id, r.topology_id, r.meter_id, r.net_demand, r.loaded_at,
       CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
       p.region
FROM meter_readings r
JOIN time_slots t ON t.time_id = r.time_id
JOIN demand_points p ON p.topology_id = r.topology_id
WHERE r.net_demand IS NOT NULL
