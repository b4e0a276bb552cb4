WITH v AS (SELECT DISTINCT s.* FROM status_samples s WHERE s.equipment_id IN (SELECT equip_pk FROM equipment)),
m AS (SELECT *, max(observed_at) OVER (PARTITION BY equipment_id ORDER BY sample_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM v)
SELECT equipment_id, COUNT(*) AS LateSamples, MAX(epoch_us(seen) - epoch_us(observed_at)) / 1e6 AS MaxLagSeconds
FROM m WHERE seen > observed_at GROUP BY equipment_id
