-- Mean supply, demand and speed per weather label, each side aggregated first, labels on both sides only.
WITH s AS (SELECT DISTINCT valid_from, cell, demand, supply FROM surge_log),
     c AS (SELECT DISTINCT valid_from, cell, avg_speed FROM congestion_log),
     w AS (SELECT DISTINCT valid_from, weather FROM weather_log),
     market AS (
        SELECT w.weather, avg(s.supply::DOUBLE) AS avg_supply, avg(s.demand::DOUBLE) AS avg_demand
        FROM s JOIN w ON s.valid_from = w.valid_from GROUP BY w.weather),
     speed AS (
        SELECT w.weather, avg(c.avg_speed) AS avg_speed
        FROM c JOIN w ON c.valid_from = w.valid_from WHERE isfinite(c.avg_speed) GROUP BY w.weather)
SELECT market.weather, avg_supply, avg_demand, avg_speed
FROM market JOIN speed ON market.weather = speed.weather
