-- uses: import_orders, run_rates
SELECT o.OrderNo, o.OpNo, r.Equipment AS Resource, 1 AS AutomaticSequencing, r.UnitsPerHour AS ResourceRatePerHour
FROM import_orders o JOIN run_rates r ON r.OperationName = o.OperationName
