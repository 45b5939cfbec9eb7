-- Holiday over working-weekday mean demand per region and hour.
WITH h AS (
  SELECT region, ts, CAST(ts AS DATE) AS day, CAST(hour(ts) AS INTEGER) AS hour, demand
  FROM (
    SELECT p.region,
           CAST(t.day AS TIMESTAMP) + CAST(t.hour_ending AS INTEGER) * INTERVAL 1 HOUR AS ts,
           CAST(SUM(r.net_demand) AS DOUBLE) AS demand
    FROM meter_readings r
    JOIN time_slots t ON t.time_id = r.time_id
    JOIN demand_points p ON p.topology_id = r.topology_id
    WHERE r.net_demand > 0 AND p.agent IS NOT NULL
      AND p.agent NOT IN (SELECT agent FROM excluded_agents)
    GROUP BY p.region, t.day, t.hour_ending
  ) s
),
cal AS (
  SELECT d.day,
         COALESCE(x.holiday, 0) AS holiday
  FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
        FROM holidays) d
  LEFT JOIN holidays x ON x.day = d.day
)
SELECT * FROM (
  SELECT region, hour,
         AVG(CASE WHEN c.holiday = 1 THEN demand END) AS holiday_avg,
         AVG(CASE WHEN c.holiday = 0 AND isodow(ts) <= 5 THEN demand END) AS working_avg,
         AVG(CASE WHEN c.holiday = 1 THEN demand END)
           / AVG(CASE WHEN c.holiday = 0 AND isodow(ts) <= 5 THEN demand END) AS ratio
  FROM h JOIN cal c USING (day)
  GROUP BY 1, 2
) x WHERE holiday_avg IS NOT NULL AND working_avg IS NOT NULL
