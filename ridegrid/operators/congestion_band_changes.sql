-- Congestion rows whose stored band differs from the legend band, compared as exact text.
SELECT * FROM (
    SELECT DISTINCT
        valid_from, cell, avg_speed, congestion AS stored,
        CASE WHEN avg_speed IS NULL OR isnan(avg_speed) OR isinf(avg_speed) THEN NULL
             WHEN avg_speed < 20 THEN 'HIGH'
             WHEN avg_speed <= 25 THEN 'MODERATE'
             ELSE 'LOW' END AS level
    FROM congestion_log
) WHERE level IS NOT NULL AND level IS DISTINCT FROM stored
