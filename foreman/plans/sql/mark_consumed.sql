SELECT Id, ResourceId, TemplateId, IsException, FromDate, ToDate, TimeCategory, Level1, Level2, Level3, Level4,
  1 AS Consumed
FROM periods
