-- The weather log with every valid_from once.
SELECT DISTINCT valid_from, valid_to, weather FROM weather_log
