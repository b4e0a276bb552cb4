-- uses: order_info_feed
SELECT OrderPrimaryKey AS MesOrderPk, OrderId AS OrderNo, EntryId AS OperationName, Sequence AS OpNo, DueDate,
  ProducedQuantity AS MidBatchQuantity, OrderStatus, EntryPrimaryKey AS MesOperationPk, EntryStatusId AS OperationProgress,
  ProcTimeType AS ProcessTimeType
FROM order_info_feed
WHERE OrderPrimaryKey IS NOT NULL AND OrderId IS NOT NULL AND EntryId IS NOT NULL AND Sequence IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY OrderPrimaryKey, OrderId, EntryId, Sequence
  ORDER BY DueDate NULLS FIRST, ProducedQuantity NULLS FIRST, OrderStatus NULLS FIRST, EntryPrimaryKey NULLS FIRST,
    EntryStatusId NULLS FIRST, ProcTimeType NULLS FIRST) = 1
