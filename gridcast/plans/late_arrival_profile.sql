-- Lateness of loads after the hour ends (wall time read as UTC), per UTC load day.
WITH l AS (
  SELECT CAST(timezone('UTC', r.loaded_at) AS DATE) AS load_day,
         (epoch_us(r.loaded_at)
          - epoch_us(CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR)) / 3600000000.0 AS h
  FROM meter_readings r JOIN time_slots t ON t.time_id = r.time_id
)
SELECT load_day, COUNT(*) AS rows, COUNT(*) FILTER (WHERE h > 24) AS over_1d,
       COUNT(*) FILTER (WHERE h > 168) AS over_7d, MAX(h) AS max_hours
FROM l GROUP BY load_day
