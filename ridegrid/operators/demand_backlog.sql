-- Arrivals, supply, demand and backlog for every tick of every cell's grid, step by step:
-- driver positions by ASOF join, then the backlog recurrence as a recursive CTE.
WITH RECURSIVE
req AS (
    SELECT DISTINCT request_id,
           (epoch_us(ts) // 600000000 + 1) * 600000000 AS t,
           greatest(0, ceil(lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
           greatest(0, ceil(lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c
    FROM ride_requests
    WHERE ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
      AND NOT isnan(lat) AND NOT isnan(lon)
      AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
png AS (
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
until AS (
    SELECT max(t) AS u FROM (SELECT t FROM req UNION ALL SELECT t FROM png)
),
drivers AS (
    SELECT driver_id, min(t) AS first_t FROM png GROUP BY driver_id
),
ticks AS (
    SELECT unnest(generate_series((SELECT min(t) FROM (SELECT t FROM req UNION ALL SELECT t FROM png)),
                                  (SELECT u FROM until), 600000000)) AS t
),
driver_ticks AS (
    SELECT d.driver_id, k.t FROM drivers d JOIN ticks k ON k.t >= d.first_t
),
positions AS (
    SELECT dt.t, l.rc FROM driver_ticks dt ASOF JOIN last_at_us l
        ON dt.driver_id = l.driver_id AND dt.t > l.us
),
sup AS (
    SELECT t, rc, count(*) AS s FROM positions GROUP BY t, rc
),
arr AS (
    SELECT t, r * 100000 + c AS rc, count(DISTINCT request_id) AS a FROM req GROUP BY t, rc
),
cells AS (
    SELECT rc, min(t) AS first_t FROM (SELECT rc, t FROM arr UNION ALL SELECT rc, t FROM sup) GROUP BY rc
),
grid AS (
    SELECT c.rc, k.t, coalesce(a.a, 0) AS a, coalesce(s.s, 0) AS s,
           row_number() OVER (PARTITION BY c.rc ORDER BY k.t) AS n
    FROM cells c JOIN ticks k ON k.t >= c.first_t
    LEFT JOIN arr a ON a.rc = c.rc AND a.t = k.t
    LEFT JOIN sup s ON s.rc = c.rc AND s.t = k.t
),
steps(rc, n, t, a, s, demand, backlog) AS (
    SELECT rc, n, t, a, s, a, greatest(0, a - s) FROM grid WHERE n = 1
    UNION ALL
    SELECT g.rc, g.n, g.t, g.a, g.s, p.backlog + g.a, greatest(0, p.backlog + g.a - g.s)
    FROM steps p JOIN grid g ON g.rc = p.rc AND g.n = p.n + 1
),
named AS (
    SELECT *,
           list_sum([((((rc % 100000) >> i) & 1) << (2 * i + 1)) | ((((rc // 100000) >> i) & 1) << (2 * i))
                     FOR i IN range(15)]) AS code
    FROM steps
)
SELECT make_timestamp(t) AS valid_from,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS cell,
       a::BIGINT AS arrivals,
       s::BIGINT AS supply,
       demand::BIGINT AS demand,
       backlog::BIGINT AS backlog
FROM named
