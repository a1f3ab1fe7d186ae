-- Mean supply and demand over surge rows per weather label.
WITH s AS (SELECT DISTINCT valid_from, cell, demand, supply FROM surge_log),
     w AS (SELECT DISTINCT valid_from, weather FROM weather_log)
SELECT w.weather, avg(s.supply::DOUBLE) AS avg_supply, avg(s.demand::DOUBLE) AS avg_demand
FROM s JOIN w ON s.valid_from = w.valid_from
GROUP BY w.weather
