WITH q AS (
  SELECT e.equip_name AS EquipmentName
  FROM equipment e JOIN equipment_class c ON e.equip_class_pk = c.equip_class_pk
  WHERE e.equip_in_plant = 1 AND c.equip_class_name = 'Wi-equipment')
SELECT h.pom_order_pk AS OrderPrimaryKey, h.pom_order_id AS OrderId,
  COALESCE(h.matl_def_id, '') AS MaterialDefinitionId, COALESCE(h.ppr_name, '') AS Recipe,
  COALESCE(h.ppr_version, '') AS RecipeVersion,
  COALESCE(h.actual_start_time, TIMESTAMP '1900-01-01') AS ActualStart,
  COALESCE(h.actual_end_time, TIMESTAMP '1900-01-01') AS ActualEndTime,
  COALESCE(h.release_date, TIMESTAMP '1900-01-01') AS ReleaseDate,
  COALESCE(h.due_date, TIMESTAMP '1900-01-01') AS DueDate,
  COALESCE(h.LatestStartTime, TIMESTAMP '1900-01-01') AS LatestStartTime,
  COALESCE(h.estimated_start_time, TIMESTAMP '1900-01-01') AS EstimatedStart,
  COALESCE(h.estimated_end_time, TIMESTAMP '1900-01-01') AS EstimatedEnd,
  COALESCE(h.pom_matl_qty, 0) AS MaterialQuantity, COALESCE(h.initial_qty, 0) AS InitialQuantity,
  COALESCE(h.produced_qty, 0) AS ProducedQuantity, COALESCE(h.scrapped_qty, 0) AS ScrapQuantity,
  COALESCE(h.pom_order_status_id, '') AS OrderStatus, COALESCE(h.pom_order_family_id, '') AS OrderFamily,
  COALESCE(h.pom_order_type_id, '') AS OrderType, COALESCE(h.ERP_ID, '') AS ErpOrder,
  e.pom_entry_id AS EntryId, e.pom_entry_pk AS EntryPrimaryKey,
  COALESCE(CASE WHEN e.fixed_duration_uom_id = 's' THEN e.fixed_duration / 86400
                WHEN e.fixed_duration_uom_id = 'min' THEN e.fixed_duration / 1440
                WHEN e.fixed_duration_uom_id = 'day' THEN e.fixed_duration
                ELSE e.fixed_duration / 24 END, 0) AS FixedDuration,
  COALESCE(e.fixed_duration_uom_id, '') AS FixedDurationUoM,
  COALESCE(e.variable_duration, 0) AS VariableDuration, COALESCE(e.variable_duration_uom_id, '') AS VariableDurationUoM,
  COALESCE(e.setup_duration, 0) AS SetupDuration, COALESCE(e.setup_duration_uom_id, '') AS SetupDurationUoM,
  COALESCE(e.estimated_start_time, TIMESTAMP '1900-01-01') AS EntryEstimatedStartTime,
  COALESCE(e.estimated_end_time, TIMESTAMP '1900-01-01') AS EntryEstimatedEndTime,
  COALESCE(e.actual_start_time, TIMESTAMP '1900-01-01') AS EntryActualStartTime,
  COALESCE(e.actual_end_time, TIMESTAMP '1900-01-01') AS EntryActualEndTime,
  COALESCE(e.earliest_start_time, TIMESTAMP '1900-01-01') AS EarliestStartTime,
  COALESCE(e.latest_end_time, TIMESTAMP '1900-01-01') AS LatestEndTime,
  COALESCE(e.imposed_start_time, TIMESTAMP '1900-01-01') AS ImposedStartTime,
  COALESCE(e.imposed_end_time, TIMESTAMP '1900-01-01') AS ImposedEndTime,
  COALESCE(e.exec_time, 0) AS EntryExecutionTime, COALESCE(e.initial_qty, 0) AS EntryInitialQuantity,
  COALESCE(e.produced_qty, 0) AS EntryProducedQuantity, COALESCE(e.scrapped_qty, 0) AS EntryScrappedQuantity,
  COALESCE(e.pom_entry_status_id, '') AS EntryStatusId, COALESCE(e.matl_def_id, '') AS EntryMaterialDefinitionId,
  COALESCE(e.bom_id, '') AS EntryBillOfMaterialId, COALESCE(e.pom_matl_qty, 0) AS EntryMaterialDefinitionQuantity,
  COALESCE(e.sequence, 0) AS Sequence, COALESCE(e.ps_name, '') AS ProductSegmentName,
  s.name AS Workcenter, s.name AS WorkcenterUnit, 'Res. Specific Rate Per Hour' AS ProcTimeType
FROM mes_orders h
JOIN mes_orders w ON w.ERP_ID = h.pom_order_id
JOIN entries e ON e.pom_order_pk = w.pom_order_pk AND e.prnt_pom_entry_pk IS NULL
JOIN equipment_spec s ON s.pom_entry_pk = e.pom_entry_pk
JOIN q ON q.EquipmentName = s.name
