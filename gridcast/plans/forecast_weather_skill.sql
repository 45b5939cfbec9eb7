-- Forecast temperature bias and error against observations by region, provider and lead.
WITH wf AS (SELECT DISTINCT * FROM weather_forecasts),
pairs AS (
  SELECT run_date, ts, 'CAP' AS region, 'GFS' AS provider, "CAP_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'CAP' AS region, 'ECM' AS provider, "CAP_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'RIO' AS region, 'GFS' AS provider, "RIO_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'RIO' AS region, 'ECM' AS provider, "RIO_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'NOR' AS region, 'GFS' AS provider, "NOR_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'NOR' AS region, 'ECM' AS provider, "NOR_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'NES' AS region, 'GFS' AS provider, "NES_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'NES' AS region, 'ECM' AS provider, "NES_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'OES' AS region, 'GFS' AS provider, "OES_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'OES' AS region, 'ECM' AS provider, "OES_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'SUR' AS region, 'GFS' AS provider, "SUR_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'SUR' AS region, 'ECM' AS provider, "SUR_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'COS' AS region, 'GFS' AS provider, "PCO_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'COS' AS region, 'ECM' AS provider, "PCO_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'AND' AS region, 'GFS' AS provider, "AND_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'AND' AS region, 'ECM' AS provider, "AND_ECM_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'PAM' AS region, 'GFS' AS provider, "PAM_GFS_T2m" AS fc FROM wf
  UNION ALL
  SELECT run_date, ts, 'PAM' AS region, 'ECM' AS provider, "PAM_ECM_T2m" AS fc FROM wf
),
obs AS (
  SELECT rs.region, o.obs_ts AS ts, AVG(CASE WHEN o.temp <> 999.9 THEN o.temp END) AS obs
  FROM region_stations rs JOIN stations s ON s.station_id = rs.station_id
  JOIN weather_obs o ON starts_with(o.source_file, replace(s.station_name, ' ', ''))
  GROUP BY 1, 2
)
SELECT p.region, p.provider, CAST(date_diff('hour', CAST(p.run_date AS TIMESTAMP), p.ts) AS INTEGER) AS lead_hours,
       COUNT(*) AS n, AVG(p.fc - o.obs) AS bias, AVG(abs(p.fc - o.obs)) AS mae
FROM pairs p JOIN obs o USING (region, ts)
WHERE p.fc IS NOT NULL AND o.obs IS NOT NULL
GROUP BY 1, 2, 3
