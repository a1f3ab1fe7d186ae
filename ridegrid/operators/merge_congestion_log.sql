-- The congestion log with every (valid_from, cell) once.
SELECT DISTINCT valid_from, valid_to, cell, avg_speed, congestion FROM congestion_log
