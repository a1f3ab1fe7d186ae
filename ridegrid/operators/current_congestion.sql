-- Congestion rows of the latest tick in the log.
SELECT DISTINCT valid_from, valid_to, cell, avg_speed, congestion
FROM congestion_log
WHERE valid_from = (SELECT max(valid_from) FROM congestion_log)
