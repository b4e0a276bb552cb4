SELECT TOOL_DEF_ID, COUNT(*) AS Rows, COUNT(DISTINCT TOOL_DEF_NAME) AS Names,
  bool_or(TOOL_DEF_NAME IS NULL) AS HasNullName
FROM tool_version GROUP BY TOOL_DEF_ID HAVING COUNT(*) >= 2
