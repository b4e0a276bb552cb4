WITH v AS (SELECT DISTINCT s.* FROM status_samples s WHERE s.equipment_id IN (SELECT equip_pk FROM equipment))
SELECT sample_id, equipment_id, observed_at, landed_at, time_category, level1, level2, level3, level4
FROM (SELECT *, row_number() OVER (PARTITION BY equipment_id ORDER BY observed_at DESC, sample_id DESC) AS rn FROM v)
WHERE rn = 1
