-- Lockdown weight of every time-dimension day from three inclusive ranges.
WITH reg AS (
  SELECT day, SUM(w) AS regime FROM (
    SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day, w
    FROM (VALUES (DATE '2020-03-20', DATE '2020-05-05', 1.0),
                 (DATE '2020-05-06', DATE '2020-05-25', 0.8),
                 (DATE '2020-05-26', DATE '2020-11-01', 0.5)) r(s, e, w)
  ) x GROUP BY day
)
SELECT d.day, CAST(COALESCE(reg.regime, 0) AS DOUBLE) AS regime
FROM (SELECT DISTINCT day FROM time_slots) d LEFT JOIN reg USING (day)
