-- Observation rows of each region's files (file name starts with the station key).
SELECT rs.region, rs.station_id, o.source_file, o.obs_ts AS ts,
       o.temp, o.pressure, o.wind_dir, o.wind_speed, o.humidity
FROM region_stations rs
JOIN stations s ON s.station_id = rs.station_id
JOIN weather_obs o ON starts_with(o.source_file, replace(s.station_name, ' ', ''))
