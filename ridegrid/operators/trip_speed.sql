-- Speed of every accepted trip: distance over elapsed hours, one row per trip_id.
SELECT DISTINCT
    trip_id,
    dropoff_ts,
    (epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) / 3600000.0::DOUBLE AS hours,
    distance_km / ((epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) / 3600000.0::DOUBLE) AS speed_kmh
FROM trips
WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts
  AND pickup_lat BETWEEN -90 AND 90 AND pickup_lon BETWEEN -180 AND 180
  AND dropoff_lat BETWEEN -90 AND 90 AND dropoff_lon BETWEEN -180 AND 180
  AND NOT isnan(pickup_lat) AND NOT isnan(pickup_lon) AND NOT isnan(dropoff_lat) AND NOT isnan(dropoff_lon)
  AND distance_km IS NOT NULL AND isfinite(distance_km) AND distance_km >= 0
