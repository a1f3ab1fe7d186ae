-- The surge log with every (valid_from, cell) once.
SELECT DISTINCT valid_from, valid_to, cell, demand, supply, surge FROM surge_log
