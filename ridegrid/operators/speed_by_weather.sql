-- Plain mean of the per-cell mean speeds per weather label (finite speeds only).
WITH c AS (SELECT DISTINCT valid_from, cell, avg_speed FROM congestion_log),
     w AS (SELECT DISTINCT valid_from, weather FROM weather_log)
SELECT w.weather, avg(c.avg_speed) AS avg_speed
FROM c JOIN w ON c.valid_from = w.valid_from
WHERE isfinite(c.avg_speed)
GROUP BY w.weather
