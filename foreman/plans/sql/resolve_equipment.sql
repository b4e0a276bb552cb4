SELECT s.equipment_id AS EquipmentId, MIN(e.equip_name) AS ResourceName
FROM (SELECT DISTINCT equipment_id FROM status_samples) s JOIN equipment e ON e.equip_pk = s.equipment_id
GROUP BY s.equipment_id
