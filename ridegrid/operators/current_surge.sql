-- Each cell's most recently written multiplier, however old.
SELECT DISTINCT s.cell, s.valid_from, s.valid_to, s.surge
FROM surge_log s
JOIN (SELECT cell, max(valid_from) AS m FROM surge_log GROUP BY cell) l
  ON l.cell = s.cell AND l.m = s.valid_from
