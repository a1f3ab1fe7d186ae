-- Congestion rows valid at the moment midway between the first and last valid_from of the log.
WITH m AS (
    SELECT make_timestamp((min(epoch_us(valid_from)) + max(epoch_us(valid_from))) // 2) AS t FROM congestion_log
)
SELECT DISTINCT c.valid_from, c.valid_to, c.cell, c.avg_speed, c.congestion
FROM congestion_log c, m
WHERE c.valid_from <= m.t AND m.t < c.valid_to
