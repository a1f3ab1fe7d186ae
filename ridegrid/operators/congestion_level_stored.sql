-- Stored congestion rows banded by the legacy rule: HIGH below 20, MODERATE only at exactly 20, LOW above.
SELECT DISTINCT
    valid_from, cell, avg_speed, congestion AS stored,
    CASE WHEN avg_speed IS NULL OR isnan(avg_speed) OR isinf(avg_speed) THEN NULL
         WHEN avg_speed < 20 THEN 'HIGH'
         WHEN avg_speed = 20 THEN 'MODERATE'
         ELSE 'LOW' END AS level
FROM congestion_log
