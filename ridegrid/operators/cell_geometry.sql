-- Exact box of every distinct cell of the surge log, decoded from its characters: the cell's
-- latitude and longitude indices (bits interleaved longitude first) scaled to degrees.
-- A cell with characters outside the alphabet keeps its row with null geometry.
WITH cells AS (
    SELECT DISTINCT cell,
           CASE WHEN regexp_full_match(lower(cell), '[0-9b-hjkmnp-z]{1,12}') THEN lower(cell) END AS n
    FROM surge_log
),
coded AS (
    SELECT cell, n, length(n) * 5 AS bits,
           list_sum([(instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(n, j + 1, 1)) - 1)::BIGINT
                         << (5 * (length(n) - 1 - j))
                     FOR j IN range(length(n))]) AS code
    FROM cells
    WHERE n IS NOT NULL
),
indexed AS (
    SELECT cell, bits // 2 AS lat_bits, bits - bits // 2 AS lon_bits,
           list_sum([((code >> (2 * i + CASE WHEN bits % 2 = 0 THEN 0 ELSE 1 END)) & 1) << i FOR i IN range(30)]) AS r,
           list_sum([((code >> (2 * i + CASE WHEN bits % 2 = 0 THEN 1 ELSE 0 END)) & 1) << i FOR i IN range(30)]) AS c
    FROM coded
),
boxes AS (
    SELECT cell, r, c,
           180.0::DOUBLE / pow(2.0, lat_bits) AS h,
           360.0::DOUBLE / pow(2.0, lon_bits) AS w
    FROM indexed
),
edges AS (
    SELECT cell, h, w, -90.0::DOUBLE + r * h AS south, -180.0::DOUBLE + c * w AS west FROM boxes
)
SELECT c.cell,
       e.south + e.h / 2 AS lat,
       e.west + e.w / 2 AS lon,
       e.south,
       e.west,
       e.south + e.h AS north,
       e.west + e.w AS east,
       e.h / 2 AS lat_err,
       e.w / 2 AS lon_err
FROM cells c LEFT JOIN edges e ON e.cell = c.cell
