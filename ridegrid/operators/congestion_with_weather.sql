-- Congestion rows of ticks with a weather label, joined on the tick.
WITH c AS (SELECT DISTINCT valid_from, cell, avg_speed FROM congestion_log),
     w AS (SELECT DISTINCT valid_from, weather FROM weather_log)
SELECT c.valid_from, c.cell, c.avg_speed, w.weather
FROM c JOIN w ON c.valid_from = w.valid_from
