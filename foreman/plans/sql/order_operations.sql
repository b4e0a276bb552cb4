WITH q AS (
  SELECT e.equip_name AS EquipmentName, e.equip_id AS EquipmentId
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment')
SELECT h.pom_order_pk AS OrderPrimaryKey, h.pom_order_id AS OrderId, w.pom_order_pk AS WorkOrderPrimaryKey,
       e.pom_entry_pk AS EntryPrimaryKey, s.name AS Workcenter, q.EquipmentId
FROM mes_orders h
JOIN mes_orders w ON w.ERP_ID = h.pom_order_id
JOIN entries e ON e.pom_order_pk = w.pom_order_pk AND e.prnt_pom_entry_pk IS NULL
JOIN equipment_spec s ON s.pom_entry_pk = e.pom_entry_pk
JOIN q ON q.EquipmentName = s.name
