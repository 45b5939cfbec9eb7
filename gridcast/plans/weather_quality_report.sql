-- Rows, span, missing and repeated hours, NULLs and sentinels per station.
WITH sr AS (
  SELECT s.station_id, o.source_file, o.obs_ts AS ts, o.temp, o.pressure, o.wind_dir, o.wind_speed, o.humidity
  FROM stations s JOIN weather_obs o ON starts_with(o.source_file, replace(s.station_name, ' ', ''))
),
ph AS (
  SELECT station_id, ts, COUNT(*) AS c,
         SUM((temp IS NULL)::INT + (pressure IS NULL)::INT + (wind_dir IS NULL)::INT
             + (wind_speed IS NULL)::INT + (humidity IS NULL)::INT) AS nulls,
         SUM(COALESCE((temp = 999.9)::INT, 0) + COALESCE((pressure = 999.9)::INT, 0)
             + COALESCE((wind_dir = 999.9)::INT, 0) + COALESCE((wind_speed = 999.9)::INT, 0)
             + COALESCE((humidity = 999.9)::INT, 0)) AS sent
  FROM sr GROUP BY 1, 2
)
SELECT station_id, SUM(c) AS rows, MIN(ts) AS first_ts, MAX(ts) AS last_ts,
       date_diff('hour', MIN(ts), MAX(ts)) + 1 - COUNT(*) AS missing_hours,
       COUNT(*) FILTER (WHERE c > 1) AS repeated_hours,
       SUM(nulls) AS null_values, SUM(sent) AS sentinels
FROM ph GROUP BY station_id
