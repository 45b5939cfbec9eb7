-- Daily workbook lockdown weight of every forecast day, 0 when missing.
SELECT d.day, COALESCE(r.regime, 0.0) AS regime
FROM (SELECT DISTINCT day FROM weather_forecasts) d LEFT JOIN regime_days r USING (day)
