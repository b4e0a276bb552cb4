WITH q AS (
  SELECT DISTINCT e.equip_name AS Name
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment')
SELECT Id, Name FROM primary_resources
UNION ALL
SELECT NULL, Name FROM q WHERE Name NOT IN (SELECT Name FROM primary_resources WHERE Name IS NOT NULL)
