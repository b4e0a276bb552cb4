WITH q AS (
  SELECT DISTINCT e.equip_name AS EquipmentName
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment')
SELECT r.Id, r.Name, q.EquipmentName
FROM primary_resources r JOIN q ON lower(rtrim(r.Name)) = lower(rtrim(q.EquipmentName))
WHERE r.Name <> q.EquipmentName AND r.Name NOT IN (SELECT EquipmentName FROM q)
