-- uses: order_tools
SELECT ToolName, COUNT(DISTINCT OrderId) AS Orders, COUNT(*) AS ToolRows
FROM order_tools WHERE ToolName IS NOT NULL GROUP BY ToolName
