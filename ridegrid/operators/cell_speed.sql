-- Trip speeds per cell and dropoff tick over step routes walked one step at a time by a recursive CTE.
-- Grid rows and columns of precision-6 cells (15 bits each, edges to the south and west);
-- a trip whose walk has not stopped within 10,000 steps is left out.
WITH RECURSIVE
acc AS (
    SELECT DISTINCT trip_id, pickup_lat AS y1, pickup_lon AS x1, dropoff_lat AS y2, dropoff_lon AS x2,
           greatest(0, ceil(dropoff_lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r2,
           greatest(0, ceil(dropoff_lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c2
    FROM trips
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts
      AND pickup_lat BETWEEN -90 AND 90 AND pickup_lon BETWEEN -180 AND 180
      AND dropoff_lat BETWEEN -90 AND 90 AND dropoff_lon BETWEEN -180 AND 180
      AND NOT isnan(pickup_lat) AND NOT isnan(pickup_lon) AND NOT isnan(dropoff_lat) AND NOT isnan(dropoff_lon)
      AND distance_km IS NOT NULL AND isfinite(distance_km) AND distance_km >= 0
),
walk(trip_id, k, lat, lon, r, c, added, go_on) AS (
    SELECT trip_id, 0, y1, x1,
           greatest(0, ceil(y1 / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT,
           greatest(0, ceil(x1 / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT,
           true, true
    FROM acc
    UNION ALL
    SELECT trip_id, k, lat, lon, r, c,
           NOT (k >= 2 AND r = pr AND c = pc),
           NOT (k >= 2 AND r = pr AND c = pc) AND NOT (r = r2 AND c = c2)
    FROM (
        SELECT w.trip_id, w.k + 1 AS k, w.r AS pr, w.c AS pc, a.r2, a.c2, n.lat, n.lon,
               greatest(0, ceil(n.lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
               greatest(0, ceil(n.lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c
        FROM walk w
        JOIN acc a ON a.trip_id = w.trip_id
        CROSS JOIN LATERAL (
            SELECT CASE WHEN a.y1 < a.y2 AND w.lat < a.y2 THEN w.lat + 0.0054::DOUBLE
                        WHEN a.y1 > a.y2 AND w.lat > a.y2 THEN w.lat - 0.0054::DOUBLE
                        ELSE w.lat END AS lat,
                   CASE WHEN a.x1 < a.x2 AND w.lon < a.x2 THEN w.lon + 0.011::DOUBLE
                        WHEN a.x1 > a.x2 AND w.lon > a.x2 THEN w.lon - 0.011::DOUBLE
                        ELSE w.lon END AS lon
        ) n
        WHERE w.go_on AND w.k < 10001
    )
),
finished AS (
    SELECT trip_id FROM walk GROUP BY trip_id HAVING min(CASE WHEN NOT go_on THEN k END) <= 10000
),
named AS (
    SELECT DISTINCT w.trip_id, w.r, w.c,
           list_sum([(((w.c >> i) & 1) << (2 * i + 1)) | (((w.r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code
    FROM walk w JOIN finished f ON f.trip_id = w.trip_id
    WHERE w.added
),
speeds AS (
    SELECT DISTINCT trip_id,
           (epoch_us(dropoff_ts) // 600000000 + 1) * 600000000 AS t,
           distance_km / ((epoch_ms(dropoff_ts) - epoch_ms(pickup_ts)) / 3600000.0::DOUBLE) AS speed_kmh
    FROM trips
    WHERE pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND dropoff_ts > pickup_ts
      AND pickup_lat BETWEEN -90 AND 90 AND pickup_lon BETWEEN -180 AND 180
      AND dropoff_lat BETWEEN -90 AND 90 AND dropoff_lon BETWEEN -180 AND 180
      AND NOT isnan(pickup_lat) AND NOT isnan(pickup_lon) AND NOT isnan(dropoff_lat) AND NOT isnan(dropoff_lon)
      AND distance_km IS NOT NULL AND isfinite(distance_km) AND distance_km >= 0
),
per_cell AS (
    SELECT s.t, n.code, count(*) AS trips, sum(s.speed_kmh) AS speed_sum
    FROM named n JOIN speeds s ON s.trip_id = n.trip_id
    GROUP BY s.t, n.code
)
SELECT make_timestamp(t) AS valid_from,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS cell,
       trips::BIGINT AS trips,
       speed_sum,
       speed_sum / trips AS avg_speed
FROM per_cell
