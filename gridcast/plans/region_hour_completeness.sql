-- Meters reporting in each region-hour against meters active that day.
WITH m AS (
  SELECT DISTINCT p.region, t.day, r.time_id, r.meter_id
  FROM meter_readings r JOIN time_slots t USING (time_id) JOIN demand_points p USING (topology_id)
), rep AS (SELECT region, day, time_id, COUNT(*) AS reporting FROM m GROUP BY 1, 2, 3),
act AS (SELECT region, day, COUNT(DISTINCT meter_id) AS active FROM m GROUP BY 1, 2)
SELECT region, time_id, reporting, active, reporting = active AS complete
FROM rep JOIN act USING (region, day)
