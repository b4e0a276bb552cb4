-- uses: order_info_feed, run_rates
SELECT DISTINCT OrderId, EntryPrimaryKey, EntryId, ProductSegmentName FROM order_info_feed f
WHERE NOT EXISTS (SELECT 1 FROM run_rates r WHERE r.OperationName = f.EntryId AND r.UnitsPerHour IS NOT NULL)
