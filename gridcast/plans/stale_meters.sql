-- Meters silent since before 2021-12-25 (as_of 2022-01-01 minus 7 days).
WITH r AS (
  SELECT r.meter_id, r.topology_id, r.time_id, r.loaded_at, t.day
  FROM meter_readings r JOIN time_slots t USING (time_id)
), l AS (
  SELECT meter_id, topology_id, day AS last_day FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id
                                 ORDER BY time_id DESC, loaded_at DESC, topology_id DESC) AS rn FROM r
  ) x WHERE rn = 1
)
SELECT l.meter_id, l.topology_id, p.region, l.last_day,
       CAST(DATE '2022-01-01' - l.last_day AS INTEGER) AS days_silent
FROM l LEFT JOIN demand_points p USING (topology_id)
WHERE l.last_day < DATE '2021-12-25'
