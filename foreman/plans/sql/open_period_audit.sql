SELECT ResourceId, COUNT(*) AS OpenPeriods, MIN(FromDate) AS EarliestFrom, MAX(FromDate) AS LatestFrom,
  COUNT(DISTINCT (TimeCategory, Level1, Level2, Level3, Level4)) = 1 AS SameStatus
FROM periods WHERE ToDate IS NULL
GROUP BY ResourceId HAVING COUNT(*) >= 2
