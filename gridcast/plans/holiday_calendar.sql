-- Dense training holiday calendar with neighbour flags.
WITH calt AS (
  SELECT d.day, COALESCE(x.holiday, 0) AS holiday
  FROM (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM holidays) d
  LEFT JOIN holidays x ON x.day = d.day
)
SELECT c.day, c.holiday, COALESCE(p.holiday, 0) AS prev_holiday, COALESCE(n.holiday, 0) AS next_holiday
FROM calt c LEFT JOIN calt p ON p.day = c.day - 1 LEFT JOIN calt n ON n.day = c.day + 1
