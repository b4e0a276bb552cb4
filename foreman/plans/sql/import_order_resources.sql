-- uses: order_resource_rates
SELECT * FROM order_resource_rates WHERE OrderNo IS NOT NULL AND OpNo IS NOT NULL AND Resource IS NOT NULL
QUALIFY ROW_NUMBER() OVER (PARTITION BY OrderNo, OpNo, Resource ORDER BY ResourceRatePerHour NULLS FIRST) = 1
