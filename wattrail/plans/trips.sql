-- Trips, for DuckDB: closed run intervals (code 3) joined to samples by a plain range
-- join on whole seconds, measured per trip; positions from the trip's 60-second trace.
, trip_iv AS (
  SELECT vehicle_id, start_time, end_time FROM ignition_intervals WHERE value_code = 3 AND end_time IS NOT NULL
),
trip_samples AS (
  SELECT i.vehicle_id, i.start_time, t.signal, t.value_num,
         floor(epoch_us(t.event_time) / 1000000) AS s
  FROM trip_iv i JOIN typed_samples t
    ON t.vehicle_id = i.vehicle_id
   AND floor(epoch_us(t.event_time) / 1000000) * 1000000 >= epoch_us(i.start_time)
   AND floor(epoch_us(t.event_time) / 1000000) * 1000000 <= epoch_us(i.end_time)
),
trip_stats AS (
  SELECT vehicle_id, start_time,
         max(value_num) FILTER (WHERE signal = 'FuelSinceRestart') AS fuel_consumed,
         max(value_num) FILTER (WHERE signal = 'FuelLevel') - min(value_num) FILTER (WHERE signal = 'FuelLevel') AS tank_consumed,
         max(value_num) FILTER (WHERE signal = 'BatterySOC') AS battery_soc_max,
         min(value_num) FILTER (WHERE signal = 'BatterySOC') AS battery_soc_min,
         max(value_num) FILTER (WHERE signal = 'Odometer') - min(value_num) FILTER (WHERE signal = 'Odometer') AS distance,
         max(value_num) FILTER (WHERE signal = 'VehicleSpeed') AS speed_max,
         avg(value_num) FILTER (WHERE signal = 'VehicleSpeed') AS speed_avg,
         max(value_num) FILTER (WHERE signal = 'ElectricRange') - min(value_num) FILTER (WHERE signal = 'ElectricRange') AS electric_range_consumed
  FROM trip_samples GROUP BY vehicle_id, start_time
),
trip_trace AS (
  SELECT vehicle_id, start_time, floor((s + 30) / 60) * 60 AS b,
         avg(value_num) FILTER (WHERE signal = 'Latitude') AS lat,
         avg(value_num) FILTER (WHERE signal = 'Longitude') AS lon
  FROM trip_samples WHERE signal IN ('Latitude', 'Longitude')
  GROUP BY ALL HAVING lat IS NOT NULL AND lon IS NOT NULL
),
trip_ends AS (
  SELECT vehicle_id, start_time, arg_min(lat, b) AS start_latitude, arg_min(lon, b) AS start_longitude,
         arg_max(lat, b) AS end_latitude, arg_max(lon, b) AS end_longitude
  FROM trip_trace GROUP BY vehicle_id, start_time
),
trips AS (
  SELECT i.vehicle_id, i.start_time, i.end_time,
         (epoch_us(i.end_time) - epoch_us(i.start_time)) / 60000000.0 AS duration,
         s.fuel_consumed, s.tank_consumed, s.battery_soc_max, s.battery_soc_min,
         s.battery_soc_max - s.battery_soc_min AS battery_soc_delta, s.distance, s.speed_max, s.speed_avg,
         s.electric_range_consumed, e.start_latitude, e.start_longitude, e.end_latitude, e.end_longitude,
         CAST(round(e.start_latitude, 6) AS DECIMAL(18, 6))::VARCHAR || ',' || CAST(round(e.start_longitude, 6) AS DECIMAL(18, 6))::VARCHAR AS start_lat_long,
         CAST(round(e.end_latitude, 6) AS DECIMAL(18, 6))::VARCHAR || ',' || CAST(round(e.end_longitude, 6) AS DECIMAL(18, 6))::VARCHAR AS end_lat_long
  FROM trip_iv i LEFT JOIN trip_stats s USING (vehicle_id, start_time) LEFT JOIN trip_ends e USING (vehicle_id, start_time)
)
