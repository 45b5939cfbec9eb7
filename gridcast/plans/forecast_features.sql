-- Forecast feature rows per run, modelled region and hour.
WITH wf AS (SELECT DISTINCT * FROM weather_forecasts WHERE hour BETWEEN 0 AND 23),
calf AS (
  SELECT d.day, CASE WHEN x.day IS NULL THEN 0 ELSE x.holiday END AS holiday
  FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM holidays) d
  LEFT JOIN holidays x ON x.day = d.day
),
calfn AS (
  SELECT c.day, c.holiday, COALESCE(p.holiday, 0) AS prev_holiday, COALESCE(n.holiday, 0) AS next_holiday
  FROM calf c LEFT JOIN calf p ON p.day = c.day - 1 LEFT JOIN calf n ON n.day = c.day + 1
),
long AS (
  SELECT run_date, 'CAP' AS region, ts, day, hour, "CAP_GFS_T2m" AS temp, "CAP_GFS_SLP" AS pressure, "CAP_GFS_WD10m" AS wind_dir, "CAP_GFS_WS10m" AS wind_speed, "CAP_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'RIO' AS region, ts, day, hour, "RIO_GFS_T2m" AS temp, "RIO_GFS_SLP" AS pressure, "RIO_GFS_WD10m" AS wind_dir, "RIO_GFS_WS10m" AS wind_speed, "RIO_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'NOR' AS region, ts, day, hour, "NOR_GFS_T2m" AS temp, "NOR_GFS_SLP" AS pressure, "NOR_GFS_WD10m" AS wind_dir, "NOR_GFS_WS10m" AS wind_speed, "NOR_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'NES' AS region, ts, day, hour, "NES_GFS_T2m" AS temp, "NES_GFS_SLP" AS pressure, "NES_GFS_WD10m" AS wind_dir, "NES_GFS_WS10m" AS wind_speed, "NES_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'OES' AS region, ts, day, hour, "OES_GFS_T2m" AS temp, "OES_GFS_SLP" AS pressure, "OES_GFS_WD10m" AS wind_dir, "OES_GFS_WS10m" AS wind_speed, "OES_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'SUR' AS region, ts, day, hour, "SUR_GFS_T2m" AS temp, "SUR_GFS_SLP" AS pressure, "SUR_GFS_WD10m" AS wind_dir, "SUR_GFS_WS10m" AS wind_speed, "SUR_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'COS' AS region, ts, day, hour, "PCO_GFS_T2m" AS temp, "PCO_GFS_SLP" AS pressure, "PCO_GFS_WD10m" AS wind_dir, "PCO_GFS_WS10m" AS wind_speed, "PCO_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'AND' AS region, ts, day, hour, "AND_GFS_T2m" AS temp, "AND_GFS_SLP" AS pressure, "AND_GFS_WD10m" AS wind_dir, "AND_GFS_WS10m" AS wind_speed, "AND_GFS_RH2m" AS humidity FROM wf
  UNION ALL
  SELECT run_date, 'PAM' AS region, ts, day, hour, "PAM_GFS_T2m" AS temp, "PAM_GFS_SLP" AS pressure, "PAM_GFS_WD10m" AS wind_dir, "PAM_GFS_WS10m" AS wind_speed, "PAM_GFS_RH2m" AS humidity FROM wf
)
SELECT l.run_date, l.region, l.ts, l.temp, l.temp * l.temp AS temp2, l.temp * l.temp * l.temp AS temp3,
       l.pressure, l.wind_dir, l.wind_speed, l.humidity, l.hour,
       CAST(isodow(l.ts) - 1 AS INTEGER) AS weekday, CAST(month(l.ts) AS INTEGER) AS month,
       c.holiday, c.prev_holiday, c.next_holiday, COALESCE(r.regime, 0.0) AS regime
FROM long l LEFT JOIN calfn c ON c.day = l.day LEFT JOIN regime_days r ON r.day = l.day
