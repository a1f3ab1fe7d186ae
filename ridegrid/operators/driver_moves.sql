-- Net driver moves per cell and tick, from each driver's cell at every tick of the full
-- driver x tick grid (ASOF join) compared with its cell one tick earlier.
WITH png AS (
    SELECT driver_id, ping_id, epoch_us(ts) AS us,
           (epoch_us(ts) // 600000000 + 1) * 600000000 AS t,
           greatest(0, ceil(lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
           greatest(0, ceil(lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c
    FROM driver_pings
    WHERE ts IS NOT NULL AND driver_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
last_at_us AS (
    SELECT driver_id, us, arg_max(r * 100000 + c, ping_id) AS rc FROM png GROUP BY driver_id, us
),
drivers AS (
    SELECT driver_id, min(t) AS first_t FROM png GROUP BY driver_id
),
ticks AS (
    SELECT unnest(generate_series((SELECT min(t) FROM png), (SELECT max(t) FROM png), 600000000)) AS t
),
driver_ticks AS (
    SELECT d.driver_id, k.t FROM drivers d JOIN ticks k ON k.t >= d.first_t
),
positions AS (
    SELECT dt.driver_id, dt.t, l.rc FROM driver_ticks dt ASOF JOIN last_at_us l
        ON dt.driver_id = l.driver_id AND dt.t > l.us
),
before AS (
    SELECT p.t, p.rc, q.rc AS prev
    FROM positions p LEFT JOIN positions q ON q.driver_id = p.driver_id AND q.t = p.t - 600000000
),
deltas AS (
    SELECT t, rc, 1 AS d FROM before WHERE prev IS NULL OR prev <> rc
    UNION ALL
    SELECT t, prev AS rc, -1 AS d FROM before WHERE prev IS NOT NULL AND prev <> rc
),
net AS (
    SELECT t, rc, sum(d) AS delta,
           list_sum([((((rc % 100000) >> i) & 1) << (2 * i + 1)) | ((((rc // 100000) >> i) & 1) << (2 * i))
                     FOR i IN range(15)]) AS code
    FROM deltas GROUP BY t, rc HAVING sum(d) <> 0
)
SELECT make_timestamp(t) AS valid_from,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS cell,
       delta::BIGINT AS delta
FROM net
