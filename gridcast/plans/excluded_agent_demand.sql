-- Hourly positive demand of the excluded heavy-industry agents per region.
SELECT p.region, p.agent, e.label,
       CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
       CAST(SUM(r.net_demand) AS DOUBLE) AS demand
FROM meter_readings r
JOIN time_slots t ON t.time_id = r.time_id
JOIN demand_points p ON p.topology_id = r.topology_id
JOIN excluded_agents e ON e.agent = p.agent
WHERE r.net_demand > 0
GROUP BY 1, 2, 3, 4
