WITH q AS (
  SELECT e.equip_name AS EquipmentName, e.equip_id AS EquipmentId
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment')
SELECT p.Id, p.ResourceId, p.FromDate, p.ToDate,
  date_diff('minute', date_trunc('minute', p.FromDate), date_trunc('minute', p.ToDate)) AS MinutesInState,
  p.TimeCategory, p.Level1, p.Level2, p.Level3, p.Level4, q.EquipmentId AS Name, p.Consumed
FROM periods p JOIN primary_resources r ON r.Id = p.ResourceId JOIN q ON q.EquipmentName = r.Name
