-- Weather label of every tick from the tick at or after the first usable observation to the
-- tick at or before the last one: the latest observation at or before the tick (ASOF join).
WITH obs AS (
    SELECT DISTINCT obs_id, epoch_us(ts) AS us, upper(regexp_replace(weather, '^\s+|\s+$', '', 'g')) AS w
    FROM weather_obs
    WHERE ts IS NOT NULL
),
usable AS (
    SELECT * FROM obs WHERE w IS NOT NULL AND w <> ''
),
latest_at_us AS (
    SELECT us, arg_max(w, obs_id) AS w FROM usable GROUP BY us
),
ticks AS (
    SELECT unnest(generate_series((SELECT ceil(min(us) / 600000000.0)::BIGINT * 600000000 FROM usable),
                                  (SELECT (max(us) // 600000000) * 600000000 FROM usable),
                                  600000000)) AS t
)
SELECT make_timestamp(k.t) AS valid_from, l.w AS weather
FROM ticks k ASOF JOIN latest_at_us l ON k.t >= l.us
