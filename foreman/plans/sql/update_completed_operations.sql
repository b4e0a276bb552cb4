-- uses: import_orders, completed_operations
SELECT o.MesOrderPk, o.OrderNo, o.OperationName, o.OpNo, o.DueDate,
  CASE WHEN c.Opno IS NULL THEN o.MidBatchQuantity ELSE c.ProducedQuantity END AS MidBatchQuantity, o.OrderStatus,
  o.MesOperationPk, CASE WHEN c.Opno IS NULL THEN o.OperationProgress ELSE c.EntryStatusId END AS OperationProgress,
  o.ProcessTimeType, c.ActualStart AS SetupStart, c.ActualStart AS StartTime, c.ActualEndTime AS EndTime,
  c.ActualEndTime AS MidBatchTime, c.UseActualTimes
FROM import_orders o LEFT JOIN (
  SELECT * FROM completed_operations QUALIFY ROW_NUMBER() OVER (PARTITION BY OrderId, Opno
    ORDER BY ActualStart NULLS FIRST, ActualEndTime NULLS FIRST, ProducedQuantity NULLS FIRST, EntryStatusId) = 1) c
ON c.OrderId = o.OrderNo AND c.Opno = o.OpNo
