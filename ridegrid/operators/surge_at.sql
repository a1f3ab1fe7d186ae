-- Surge rows valid at the moment midway between the first and last valid_from of the log.
WITH m AS (
    SELECT make_timestamp((min(epoch_us(valid_from)) + max(epoch_us(valid_from))) // 2) AS t FROM surge_log
)
SELECT DISTINCT s.valid_from, s.valid_to, s.cell, s.demand, s.supply, s.surge
FROM surge_log s, m
WHERE s.valid_from <= m.t AND m.t < s.valid_to
