-- Problems of the stored forecast workbooks per run.
WITH req AS (
  SELECT run_date, ts, day, hour,
         ("CAP_GFS_T2m" IS NULL OR "CAP_GFS_SLP" IS NULL OR "CAP_GFS_WD10m" IS NULL OR "CAP_GFS_WS10m" IS NULL OR "CAP_GFS_RH2m" IS NULL OR "RIO_GFS_T2m" IS NULL OR "RIO_GFS_SLP" IS NULL OR "RIO_GFS_WD10m" IS NULL OR "RIO_GFS_WS10m" IS NULL OR "RIO_GFS_RH2m" IS NULL OR "NOR_GFS_T2m" IS NULL OR "NOR_GFS_SLP" IS NULL OR "NOR_GFS_WD10m" IS NULL OR "NOR_GFS_WS10m" IS NULL OR "NOR_GFS_RH2m" IS NULL OR "NES_GFS_T2m" IS NULL OR "NES_GFS_SLP" IS NULL OR "NES_GFS_WD10m" IS NULL OR "NES_GFS_WS10m" IS NULL OR "NES_GFS_RH2m" IS NULL OR "OES_GFS_T2m" IS NULL OR "OES_GFS_SLP" IS NULL OR "OES_GFS_WD10m" IS NULL OR "OES_GFS_WS10m" IS NULL OR "OES_GFS_RH2m" IS NULL OR "SUR_GFS_T2m" IS NULL OR "SUR_GFS_SLP" IS NULL OR "SUR_GFS_WD10m" IS NULL OR "SUR_GFS_WS10m" IS NULL OR "SUR_GFS_RH2m" IS NULL OR "PCO_GFS_T2m" IS NULL OR "PCO_GFS_SLP" IS NULL OR "PCO_GFS_WD10m" IS NULL OR "PCO_GFS_WS10m" IS NULL OR "PCO_GFS_RH2m" IS NULL OR "AND_GFS_T2m" IS NULL OR "AND_GFS_SLP" IS NULL OR "AND_GFS_WD10m" IS NULL OR "AND_GFS_WS10m" IS NULL OR "AND_GFS_RH2m" IS NULL OR "PAM_GFS_T2m" IS NULL OR "PAM_GFS_SLP" IS NULL OR "PAM_GFS_WD10m" IS NULL OR "PAM_GFS_WS10m" IS NULL OR "PAM_GFS_RH2m" IS NULL) AS any_null
  FROM weather_forecasts
), p AS (
  SELECT run_date, 'hour_out_of_range' AS problem, COUNT(*) FILTER (WHERE hour NOT BETWEEN 0 AND 23) AS count FROM req GROUP BY 1
  UNION ALL
  SELECT run_date, 'day_hour_mismatch', COUNT(*) FILTER (WHERE day <> CAST(ts AS DATE) OR hour <> hour(ts)) FROM req GROUP BY 1
  UNION ALL
  SELECT run_date, 'null_value', COUNT(*) FILTER (WHERE any_null) FROM req GROUP BY 1
  UNION ALL
  SELECT a.run_date, 'repeated_row', a.n - b.n FROM
    (SELECT run_date, COUNT(*) AS n FROM weather_forecasts GROUP BY 1) a
    JOIN (SELECT run_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM weather_forecasts) d GROUP BY 1) b
    USING (run_date)
)
SELECT run_date, problem, CAST(count AS BIGINT) AS count FROM p WHERE count > 0
