-- Every precision-6 cell of each usable viewport box, row by row and column by column from the
-- south-west corner cell to the north-east corner cell.
WITH usable AS (
    SELECT box_id,
           greatest(0, ceil(south / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r0,
           greatest(0, ceil(west / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c0,
           greatest(0, ceil(north / (180.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS r1,
           greatest(0, ceil(east / (360.0::DOUBLE / 32768)) - 1 + 16384)::BIGINT AS c1
    FROM map_boxes
    WHERE south IS NOT NULL AND west IS NOT NULL AND north IS NOT NULL AND east IS NOT NULL
      AND NOT isnan(south) AND NOT isnan(west) AND NOT isnan(north) AND NOT isnan(east)
      AND south BETWEEN -90 AND 90 AND north BETWEEN -90 AND 90
      AND west BETWEEN -180 AND 180 AND east BETWEEN -180 AND 180
      AND south <= north AND west <= east
),
rows_ AS (
    SELECT box_id, c0, c1, unnest(range(r0, r1 + 1)) AS r FROM usable
),
slots AS (
    SELECT box_id, r, unnest(range(c0, c1 + 1)) AS c FROM rows_
),
named AS (
    SELECT box_id,
           list_sum([(((c >> i) & 1) << (2 * i + 1)) | (((r >> i) & 1) << (2 * i)) FOR i IN range(15)]) AS code
    FROM slots
)
SELECT box_id,
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (5 * (5 - j))) & 31)::INT + 1, 1)
                       FOR j IN range(6)], 'string_agg', '') AS cell
FROM named
