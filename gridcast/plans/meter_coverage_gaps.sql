-- Runs of hours a meter missed between two reported hours.
WITH ids AS (
  SELECT DISTINCT r.meter_id, r.time_id FROM meter_readings r JOIN time_slots t USING (time_id)
), g AS (
  SELECT meter_id, time_id, lag(time_id) OVER (PARTITION BY meter_id ORDER BY time_id) AS prev FROM ids
)
SELECT g.meter_id, g.prev + 1 AS gap_start, g.time_id - 1 AS gap_end, g.time_id - g.prev - 1 AS hours,
       t.day AS start_day
FROM g LEFT JOIN time_slots t ON t.time_id = g.prev + 1
WHERE g.time_id - g.prev > 1
