SELECT DISTINCT e.equip_name AS GroupName, e.equip_superior AS ResourceName
FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment' AND e.equip_superior IS NOT NULL
