-- Weather label of every tick that wrote a surge or congestion log row and has an observation
-- at or before it: the latest usable observation by (ts, obs_id) (ASOF join).
WITH obs AS (
    SELECT DISTINCT obs_id, epoch_us(ts) AS us, upper(regexp_replace(weather, '^\s+|\s+$', '', 'g')) AS w
    FROM weather_obs
    WHERE ts IS NOT NULL
),
latest_at_us AS (
    SELECT us, arg_max(w, obs_id) AS w FROM obs WHERE w IS NOT NULL AND w <> '' GROUP BY us
),
active AS (
    SELECT DISTINCT epoch_us(valid_from) AS t
    FROM (SELECT valid_from FROM surge_log UNION ALL SELECT valid_from FROM congestion_log)
)
SELECT make_timestamp(a.t) AS valid_from, make_timestamp(a.t + 600000000) AS valid_to, l.w AS weather
FROM active a ASOF JOIN latest_at_us l ON a.t >= l.us
