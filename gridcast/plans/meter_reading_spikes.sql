-- Current readings whose absolute value is at least 40 times the median absolute
-- non-zero current reading of the same meter; ts is NULL for hours outside time_slots.
WITH v AS (SELECT DISTINCT time_id, topology_id, meter_id, net_demand, loaded_at FROM meter_readings),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY meter_id, time_id
                                 ORDER BY loaded_at DESC, net_demand DESC NULLS LAST, topology_id DESC) AS rn
    FROM v) x
  WHERE rn = 1 AND net_demand IS NOT NULL
),
med AS (
  SELECT meter_id, median(abs(net_demand::DOUBLE)) FILTER (WHERE net_demand <> 0) AS meter_median
  FROM cur GROUP BY meter_id
)
SELECT c.meter_id, c.topology_id, c.time_id,
       CAST(s.day AS TIMESTAMP) + CAST(s.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
       c.net_demand::DOUBLE AS net_demand, m.meter_median,
       abs(c.net_demand::DOUBLE) / m.meter_median AS ratio
FROM cur c
JOIN med m USING (meter_id)
LEFT JOIN time_slots s USING (time_id)
WHERE m.meter_median > 0 AND abs(c.net_demand::DOUBLE) >= 40 * m.meter_median
