-- uses: order_info_feed
SELECT OrderId, COUNT(DISTINCT EntryPrimaryKey) AS Operations,
  COUNT(DISTINCT CASE WHEN EntryStatusId = 'Complete' THEN EntryPrimaryKey END) AS Completed,
  COUNT(DISTINCT CASE WHEN EntryStatusId = 'Complete' THEN EntryPrimaryKey END) / COUNT(DISTINCT EntryPrimaryKey) AS Progress
FROM order_info_feed GROUP BY OrderId
