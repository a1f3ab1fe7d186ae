-- Distinct usable requests per precision-6 cell and ten-minute tick (the first tick after the request).
WITH req AS (
    SELECT DISTINCT request_id,
           (epoch_us(ts) // 600000000 + 1) * 600000000 AS t,
           greatest(0, ceil(lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
           greatest(0, ceil(lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c
    FROM ride_requests
    WHERE ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
      AND NOT isnan(lat) AND NOT isnan(lon)
),
counted AS (
    SELECT t, list_sum([(((c >> i) & 1) << (2 * i + 1)) | (((r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code,
           count(DISTINCT request_id) AS arrivals
    FROM req GROUP BY t, r, c
)
SELECT make_timestamp(t) AS valid_from,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS cell,
       arrivals
FROM counted
