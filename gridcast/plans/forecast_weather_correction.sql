-- Forecast weather per run, fitted to the observations that the run could know.
WITH rows AS (SELECT row_number() OVER () AS row_no, * FROM (SELECT DISTINCT * FROM weather_forecasts) d),
cells AS (
  SELECT * FROM (SELECT row_no, run_date, ts, COLUMNS('_GFS_') FROM rows) w
  UNPIVOT INCLUDE NULLS (x FOR cell IN (COLUMNS('_GFS_')))
),
f AS (
  SELECT row_no, run_date, ts, region, split_part(cell, '_', 3) AS measure, x
  FROM cells JOIN region_stations ON forecast_code = split_part(cell, '_', 1)
  WHERE model_order IS NOT NULL
),
o AS (
  SELECT r.region, w.obs_ts AS ts,
         AVG(temp) FILTER (WHERE temp <> 999.9) AS "T2m", AVG(pressure) FILTER (WHERE pressure <> 999.9) AS "SLP",
         AVG(wind_speed) FILTER (WHERE wind_speed <> 999.9) AS "WS10m",
         AVG(humidity) FILTER (WHERE humidity <> 999.9) AS "RH2m"
  FROM region_stations r JOIN stations s ON s.station_id = r.station_id
  JOIN weather_obs w ON starts_with(w.source_file, replace(s.station_name, ' ', ''))
  GROUP BY 1, 2
),
pairs AS (
  SELECT run_date, region, ts, measure, x,
         CASE measure WHEN 'T2m' THEN "T2m" WHEN 'SLP' THEN "SLP" WHEN 'WS10m' THEN "WS10m" WHEN 'RH2m' THEN "RH2m" END AS y
  FROM f JOIN o USING (region, ts)
),
fits AS (
  SELECT r.run_date, p.region, p.measure, COUNT(DISTINCT p.x) AS n,
         regr_slope(p.y, p.x) AS b, regr_intercept(p.y, p.x) AS a
  FROM (SELECT DISTINCT run_date FROM weather_forecasts) r
  JOIN pairs p ON p.run_date < r.run_date AND p.ts < CAST(r.run_date AS TIMESTAMP)
  WHERE p.x IS NOT NULL AND p.y IS NOT NULL
  GROUP BY 1, 2, 3
),
fixed AS (
  SELECT row_no, f.run_date, f.region, f.ts, f.measure, CASE WHEN n > 1 THEN a + b * x ELSE x END AS v
  FROM f LEFT JOIN fits t ON t.run_date = f.run_date AND t.region = f.region AND t.measure = f.measure
)
SELECT run_date, region, ts,
       MAX(v) FILTER (WHERE measure = 'T2m') AS temp, MAX(v) FILTER (WHERE measure = 'SLP') AS pressure,
       MAX(v) FILTER (WHERE measure = 'WD10m') AS wind_dir, MAX(v) FILTER (WHERE measure = 'WS10m') AS wind_speed,
       MAX(v) FILTER (WHERE measure = 'RH2m') AS humidity
FROM fixed GROUP BY row_no, run_date, region, ts
