SELECT Id, ResourceId, TemplateId, IsException, FromDate,
  COALESCE(ToDate, TIMESTAMP '2026-06-29 00:00:00') AS ToDate, TimeCategory, Level1, Level2, Level3, Level4,
  CASE WHEN ToDate IS NULL THEN 0 ELSE Consumed END AS Consumed
FROM periods
