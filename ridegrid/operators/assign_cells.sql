-- Precision-6 geohash of every request point (15 latitude and 15 longitude bits, edges to the
-- south and west), null for a point that is missing, NaN or out of range.
WITH pts AS (
    SELECT request_id, lat, lon,
           lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
               AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AS ok
    FROM ride_requests
),
idx AS (
    SELECT *,
           greatest(0, ceil(CASE WHEN ok THEN lat ELSE 0 END / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
           greatest(0, ceil(CASE WHEN ok THEN lon ELSE 0 END / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c
    FROM pts
),
named AS (
    SELECT *,
           list_sum([(((c >> i) & 1) << (2 * i + 1)) | (((r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code
    FROM idx
)
SELECT request_id, lat, lon,
       CASE WHEN ok THEN
           list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                           FOR j IN range(6)], 'string_agg', '')
       END AS cell
FROM named
