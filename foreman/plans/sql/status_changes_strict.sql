WITH v AS (SELECT DISTINCT s.* FROM status_samples s WHERE s.equipment_id IN (SELECT equip_pk FROM equipment)),
l AS (SELECT *, lag(struct_pack(c := time_category, a := level1, b := level2, d := level3, e := level4))
        OVER (PARTITION BY equipment_id ORDER BY observed_at, sample_id) AS p FROM v)
SELECT sample_id, equipment_id, observed_at, landed_at, time_category, level1, level2, level3, level4
FROM l
WHERE p IS NULL OR p.c IS DISTINCT FROM time_category OR p.a IS DISTINCT FROM level1
   OR p.b IS DISTINCT FROM level2 OR p.d IS DISTINCT FROM level3 OR p.e IS DISTINCT FROM level4
