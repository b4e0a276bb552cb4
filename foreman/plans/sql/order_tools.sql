WITH q AS (
  SELECT e.equip_name AS EquipmentName
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment'),
ops AS (
  SELECT h.pom_order_pk, h.pom_order_id, e.pom_entry_pk, e.sequence, e.ps_name
  FROM mes_orders h
  JOIN mes_orders w ON w.ERP_ID = h.pom_order_id
  JOIN entries e ON e.pom_order_pk = w.pom_order_pk AND e.prnt_pom_entry_pk IS NULL
  JOIN equipment_spec s ON s.pom_entry_pk = e.pom_entry_pk
  JOIN q ON q.EquipmentName = s.name)
SELECT o.pom_order_pk AS OrderPrimaryKey, o.pom_order_id AS OrderId, o.pom_entry_pk AS EntryPrimaryKey,
       o.sequence AS Sequence, v.TOOL_DEF_ID AS ToolDefinitionId, v.TOOL_DEF_NAME AS ToolName
FROM ops o JOIN tool_spec t ON t.ps = o.ps_name
JOIN tool_item i ON i.SPEC_NUM = t.NUM
JOIN tool_version v ON v.TOOL_DEF_ID = i.id
