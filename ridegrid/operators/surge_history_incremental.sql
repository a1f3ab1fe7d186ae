-- Surge history continued from the state at 2024-03-04 00:00: drivers stay in their opening cell until
-- their first new ping (ASOF join), and each cell's backlog recurrence starts with its opening backlog.
WITH RECURSIVE
opening AS (
    SELECT epoch_us(TIMESTAMP '2024-03-04 00:00:00') AS t0
),
points AS (
    SELECT 'request' AS kind, request_id AS id, NULL::BIGINT AS driver_id, epoch_us(ts) AS us, lat, lon FROM ride_requests
    UNION ALL
    SELECT 'ping', ping_id, driver_id, epoch_us(ts), lat, lon FROM driver_pings WHERE driver_id IS NOT NULL
),
coded AS (
    SELECT DISTINCT kind, id, driver_id, us, (us // 600000000 + 1) * 600000000 AS t,
           greatest(0, ceil(lat / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r,
           greatest(0, ceil(lon / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c
    FROM points, opening
    WHERE us >= t0 AND NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
),
located AS (
    SELECT * EXCLUDE (r, c, code),
           list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                           FOR j IN range(6)], 'string_agg', '') AS cell
    FROM (SELECT *, list_sum([(((c >> i) & 1) << (2 * i + 1)) | (((r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code FROM coded)
),
positions AS (
    SELECT driver_id, us, arg_max(cell, id) AS cell FROM located WHERE kind = 'ping' GROUP BY driver_id, us
    UNION ALL
    SELECT driver_id, t0 - 1, cell FROM opening_drivers, opening
),
ticks AS (
    SELECT unnest(generate_series((SELECT t0 FROM opening) + 600000000, (SELECT max(t) FROM located), 600000000)) AS t
),
sup AS (
    SELECT t, cell, count(*) AS s FROM (
        SELECT k.t, p.cell FROM (SELECT driver_id, t FROM (SELECT DISTINCT driver_id FROM positions), ticks) k
        ASOF JOIN positions p ON k.driver_id = p.driver_id AND k.t > p.us
    ) GROUP BY t, cell
),
arr AS (
    SELECT t, cell, count(DISTINCT id) AS a FROM located WHERE kind = 'request' GROUP BY t, cell
),
grid AS (
    SELECT c.cell, k.t, coalesce(a, 0) AS a, coalesce(s, 0) AS s, greatest(0, coalesce(b.backlog, 0)) AS b,
           row_number() OVER (PARTITION BY c.cell ORDER BY k.t) AS n
    FROM (SELECT cell FROM arr UNION SELECT cell FROM opening_backlog) c CROSS JOIN ticks k
    LEFT JOIN opening_backlog b ON b.cell = c.cell
    LEFT JOIN arr ON arr.cell = c.cell AND arr.t = k.t
    LEFT JOIN sup ON sup.cell = c.cell AND sup.t = k.t
),
steps(cell, n, t, s, demand) AS (
    SELECT cell, n, t, s, b + a FROM grid WHERE n = 1
    UNION ALL
    SELECT g.cell, g.n, g.t, g.s, greatest(0, p.demand - p.s) + g.a FROM steps p JOIN grid g ON g.cell = p.cell AND g.n = p.n + 1
)
SELECT make_timestamp(t) AS valid_from,
       make_timestamp(t + 600000000) AS valid_to,
       cell,
       demand::BIGINT AS demand,
       s::BIGINT AS supply,
       CASE WHEN s = 0 THEN 10.0 ELSE least(greatest(demand / s, 1.0), 10.0) END::DOUBLE AS surge
FROM steps WHERE demand > 0
