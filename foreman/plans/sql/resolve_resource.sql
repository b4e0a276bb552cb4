WITH n AS (
  SELECT s.equipment_id AS EquipmentId, MIN(e.equip_name) AS ResourceName
  FROM (SELECT DISTINCT equipment_id FROM status_samples) s JOIN equipment e ON e.equip_pk = s.equipment_id
  GROUP BY s.equipment_id)
SELECT n.EquipmentId, n.ResourceName, r.Id AS ResourceId
FROM n LEFT JOIN primary_resources r ON r.Name = substr(n.ResourceName, 1, 50)
