-- The 3x3 block (the cell itself included) of every distinct 6-character cell of the congestion_log, found by decoding the
-- cell into grid indices and encoding the moved indices; nothing wraps at the poles or the
-- antimeridian.
WITH cells AS (
    SELECT DISTINCT cell, lower(cell) AS n FROM congestion_log
    WHERE regexp_full_match(lower(cell), '[0-9b-hjkmnp-z]{6}')
),
coded AS (
    SELECT cell,
           list_sum([(instr('0123456789bcdefghjkmnpqrstuvwxyz', substr(n, j + 1, 1)) - 1)::BIGINT << (5 * (5 - j))
                     FOR j IN range(6)]) AS code
    FROM cells
),
indexed AS (
    SELECT cell,
           list_sum([((code >> (2 * i)) & 1) << i FOR i IN range(15)]) AS r,
           list_sum([((code >> (2 * i + 1)) & 1) << i FOR i IN range(15)]) AS c
    FROM coded
),
offsets AS (
    SELECT a AS dlat, b AS dlon FROM range(-1, 2) t1(a), range(-1, 2) t2(b)
),
moved AS (
    SELECT x.cell, o.dlat, o.dlon, x.r + o.dlat AS r, x.c + o.dlon AS c
    FROM indexed x, offsets o
    WHERE true
),
named AS (
    SELECT *,
           list_sum([(((c >> i) & 1) << (2 * i + 1)) | (((r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code
    FROM moved
    WHERE r BETWEEN 0 AND 32767 AND c BETWEEN 0 AND 32767
)
SELECT cell, dlat::INT AS dlat, dlon::INT AS dlon,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS neighbour
FROM named
