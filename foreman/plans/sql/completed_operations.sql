-- uses: order_info_feed
SELECT OrderId, Sequence AS Opno, ActualStart,
  CASE WHEN ActualEndTime = TIMESTAMP '1900-01-01' THEN ActualStart + INTERVAL 6 HOUR ELSE ActualEndTime END AS ActualEndTime,
  ProducedQuantity, WorkcenterUnit, EntryStatusId, 1 AS UseActualTimes
FROM order_info_feed WHERE EntryStatusId = 'Complete'
