-- Shifts per driver with one ordered pass over each driver's pings; distances by the spherical law of
-- haversines on a sphere of 6,371.0088 km.
WITH png AS (
    SELECT DISTINCT ON (ping_id) driver_id, ping_id, ts, lat, lon,
           greatest(0, ceil(lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT * 100000
           + greatest(0, ceil(lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS rc
    FROM driver_pings
    WHERE ts IS NOT NULL AND driver_id IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
prev AS (
    SELECT *, lag(ts) OVER w AS p_ts, lag(lat) OVER w AS p_lat, lag(lon) OVER w AS p_lon
    FROM png WINDOW w AS (PARTITION BY driver_id ORDER BY ts, ping_id)
),
steps AS (
    SELECT *, (p_ts IS NULL OR ts - p_ts > INTERVAL 30 MINUTE) AS starts,
           2 * 6371.0088 * asin(sqrt(pow(sin(radians(lat - p_lat) / 2), 2)
               + cos(radians(lat)) * cos(radians(p_lat)) * pow(sin(radians(lon - p_lon) / 2), 2))) AS step,
           200.0 * (epoch_us(ts) - epoch_us(p_ts)) / 3.6e9 AS reach
    FROM prev
),
numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY driver_id ORDER BY ts, ping_id) AS shift FROM steps
)
SELECT driver_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS pings, count(DISTINCT rc) AS cells,
       coalesce(sum(step) FILTER (NOT starts AND step <= reach), 0) AS km,
       count(*) FILTER (NOT starts AND step > reach) AS jumps
FROM numbered GROUP BY driver_id, shift
