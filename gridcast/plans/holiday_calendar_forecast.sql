-- Dense forecasting holiday calendar: blank listed flags stay NULL.
WITH calf AS (
  SELECT d.day, CASE WHEN x.day IS NULL THEN 0 ELSE x.holiday END AS holiday
  FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM holidays) d
  LEFT JOIN holidays x ON x.day = d.day
),
calfn AS (
  SELECT c.day, c.holiday, COALESCE(p.holiday, 0) AS prev_holiday, COALESCE(n.holiday, 0) AS next_holiday
  FROM calf c LEFT JOIN calf p ON p.day = c.day - 1 LEFT JOIN calf n ON n.day = c.day + 1
)
SELECT * FROM calfn
