-- Surge rows of ticks with a weather label, joined on the tick.
WITH s AS (SELECT DISTINCT valid_from, cell, demand, supply, surge FROM surge_log),
     w AS (SELECT DISTINCT valid_from, weather FROM weather_log)
SELECT s.valid_from, s.cell, s.demand, s.supply, s.surge, w.weather
FROM s JOIN w ON s.valid_from = w.valid_from
