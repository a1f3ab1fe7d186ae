-- Surge and congestion per cell and tick from raw feed messages: decoding with text functions, driver
-- positions by ASOF join over the driver x tick grid, the backlog as a recursive CTE over cells x ticks.
WITH RECURSIVE
records AS (
    SELECT record_id, any_value(feed) AS feed, epoch_us(any_value(arrival_ts)) AS us,
           any_value(TRY(decode(payload))) AS txt
    FROM feed_records GROUP BY record_id
),
cleaned AS (
    SELECT record_id, feed, us, (us // 600000000 + 1) * 600000000 AS t, txt FROM records WHERE txt IS NOT NULL
),
req AS (
    SELECT t, lower(trim(txt, E' \t\r\n')) AS cell FROM cleaned
    WHERE feed = 'requests' AND regexp_full_match(lower(trim(txt, E' \t\r\n')), '[0-9b-hjkmnp-z]{6}')
),
entries AS (
    SELECT record_id, us, t, unnest(string_split(txt, ',')) AS e, generate_subscripts(string_split(txt, ','), 1) AS pos
    FROM cleaned WHERE feed = 'pings'
),
png AS (
    SELECT record_id, us, t, pos, lower(trim(p[1], E' \t\r\n')) AS cell, TRY_CAST(trim(p[2], E' \t\r\n') AS BIGINT) AS driver_id
    FROM (SELECT *, string_split(e, ';;;;') AS p FROM entries)
    WHERE len(p) = 2 AND regexp_full_match(lower(trim(p[1], E' \t\r\n')), '[0-9b-hjkmnp-z]{6}')
      AND regexp_full_match(trim(p[2], E' \t\r\n'), '[+-]?[0-9]+')
),
trip AS (
    SELECT record_id, t, TRY_CAST(trim(split_part(txt, ';;;;', 1), E' \t\r\n') AS DOUBLE) AS speed,
           unnest(list_distinct(list_transform(string_split(split_part(txt, ';;;;', 2), ','), lambda x: lower(trim(x, E' \t\r\n'))))) AS cell
    FROM cleaned WHERE feed = 'trips'
),
speeds AS (
    SELECT t, cell, avg(speed) AS avg_speed FROM trip
    WHERE isfinite(speed) AND speed >= 0 AND regexp_full_match(cell, '[0-9b-hjkmnp-z]{6}')
    GROUP BY t, cell
),
last_at_us AS (
    SELECT driver_id, us, arg_max(cell, record_id::HUGEINT * 1000000 + pos) AS cell FROM png GROUP BY driver_id, us
),
all_t AS (
    SELECT t FROM req UNION ALL SELECT t FROM png UNION ALL SELECT t FROM speeds
),
ticks AS (
    SELECT unnest(generate_series((SELECT min(t) FROM all_t), (SELECT max(t) FROM all_t), 600000000)) AS t
),
driver_ticks AS (
    SELECT driver_id, k.t FROM (SELECT driver_id, min(t) AS first_t FROM png GROUP BY driver_id) JOIN ticks k ON k.t >= first_t
),
sup AS (
    SELECT t, cell, count(*) AS s FROM (
        SELECT dt.t, l.cell FROM driver_ticks dt ASOF JOIN last_at_us l ON dt.driver_id = l.driver_id AND dt.t > l.us
    ) GROUP BY t, cell
),
arr AS (
    SELECT t, cell, count(*) AS a FROM req GROUP BY t, cell
),
grid AS (
    SELECT c.cell, k.t, coalesce(a, 0) AS a, coalesce(s, 0) AS s, row_number() OVER (PARTITION BY c.cell ORDER BY k.t) AS n
    FROM (SELECT cell, min(t) AS first_t FROM arr GROUP BY cell) c JOIN ticks k ON k.t >= c.first_t
    LEFT JOIN arr ON arr.cell = c.cell AND arr.t = k.t
    LEFT JOIN sup ON sup.cell = c.cell AND sup.t = k.t
),
steps(cell, n, t, s, demand) AS (
    SELECT cell, n, t, s, a FROM grid WHERE n = 1
    UNION ALL
    SELECT g.cell, g.n, g.t, g.s, greatest(0, p.demand - p.s) + g.a FROM steps p JOIN grid g ON g.cell = p.cell AND g.n = p.n + 1
),
priced AS (
    SELECT t, cell, demand, s, CASE WHEN s = 0 THEN 10.0 ELSE least(greatest(demand / s, 1.0), 10.0) END AS surge FROM steps WHERE demand > 0
)
SELECT make_timestamp(t) AS valid_from,
       make_timestamp(t + 600000000) AS valid_to,
       cell,
       demand::BIGINT AS demand,
       s::BIGINT AS supply,
       surge::DOUBLE AS surge,
       avg_speed,
       CASE WHEN avg_speed < 20 THEN 'HIGH' WHEN avg_speed <= 25 THEN 'MODERATE' WHEN avg_speed > 25 THEN 'LOW' END AS congestion
FROM priced FULL JOIN speeds USING (t, cell)
