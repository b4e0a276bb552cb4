WITH q AS (
  SELECT e.equip_name AS EquipmentName
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment')
SELECT name AS Name, COUNT(DISTINCT pom_entry_pk) AS Operations
FROM equipment_spec WHERE name IS NOT NULL AND name NOT IN (SELECT EquipmentName FROM q)
GROUP BY name
