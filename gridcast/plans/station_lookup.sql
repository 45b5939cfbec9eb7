-- Region -> station, name, file prefix (spaces removed) and model order.
SELECT rs.region, rs.station_id, s.station_name, replace(s.station_name, ' ', '') AS file_prefix,
       rs.model_order IS NOT NULL AS modelled, rs.model_order
FROM region_stations rs JOIN stations s USING (station_id)
