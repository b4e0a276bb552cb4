-- uses: order_info_feed
SELECT OrderPrimaryKey AS MesOrderPk, OrderId AS OrderNo, EntryId AS OperationName, Sequence AS OpNo, COUNT(*) AS Rows,
  COUNT(DISTINCT {'a': DueDate, 'b': ProducedQuantity, 'c': OrderStatus, 'd': EntryPrimaryKey, 'e': EntryStatusId, 'f': ProcTimeType}) AS DistinctValues
FROM order_info_feed
WHERE OrderPrimaryKey IS NOT NULL AND OrderId IS NOT NULL AND EntryId IS NOT NULL AND Sequence IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) >= 2
