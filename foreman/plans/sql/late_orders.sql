-- uses: order_info_feed
SELECT OrderPrimaryKey, OrderId, DueDate, MAX(EntryActualEndTime) AS LastEnd,
  date_diff('microsecond', DueDate, MAX(EntryActualEndTime)) / 3.6e9 AS LateHours
FROM order_info_feed
WHERE EntryActualEndTime <> TIMESTAMP '1900-01-01' AND DueDate <> TIMESTAMP '1900-01-01'
GROUP BY OrderPrimaryKey, OrderId, DueDate HAVING MAX(EntryActualEndTime) > DueDate
