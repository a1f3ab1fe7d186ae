-- Each driver's latest usable ping, ranked by (ts, ping_id), with the geohash cell of its point.
WITH png AS (
    SELECT driver_id, ts, ping_id, lat, lon,
           greatest(0, ceil(lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
           greatest(0, ceil(lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c,
           row_number() OVER (PARTITION BY driver_id ORDER BY ts DESC, ping_id DESC) AS k
    FROM driver_pings
    WHERE ts IS NOT NULL AND driver_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
named AS (
    SELECT *,
           list_sum([(((c >> i) & 1) << (2 * i + 1)) | (((r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code
    FROM png WHERE k = 1
)
SELECT driver_id, ts, ping_id, lat, lon,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS cell
FROM named
