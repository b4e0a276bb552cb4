SELECT e.equip_name AS EquipmentName, e.equip_id AS EquipmentId, e.equip_superior AS EquipmentSuperior
FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment'
