-- Stored surge next to demand / supply clamped to [1, 10] (10 without supply), for rows with demand.
SELECT valid_from, cell, demand, supply, stored, recomputed AS surge,
       coalesce(abs(stored - recomputed) <= 1e-9 * recomputed, false) AS matches
FROM (
    SELECT DISTINCT valid_from, cell, demand, supply, surge AS stored,
           CASE WHEN supply = 0 THEN 10.0::DOUBLE
                ELSE least(greatest(demand::DOUBLE / supply::DOUBLE, 1.0::DOUBLE), 10.0::DOUBLE) END AS recomputed
    FROM surge_log
    WHERE demand > 0
)
