-- Stored congestion rows banded by the map legend: HIGH below 20, MODERATE 20..25, LOW above 25.
SELECT DISTINCT
    valid_from, cell, avg_speed, congestion AS stored,
    CASE WHEN avg_speed IS NULL OR isnan(avg_speed) OR isinf(avg_speed) THEN NULL
         WHEN avg_speed < 20 THEN 'HIGH'
         WHEN avg_speed <= 25 THEN 'MODERATE'
         ELSE 'LOW' END AS level
FROM congestion_log
