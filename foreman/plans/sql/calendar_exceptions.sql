SELECT p.ResourceId, p.TemplateId, s.StateId, 1 AS IsException, p.FromDate,
  COALESCE(p.ToDate, p.FromDate + INTERVAL 90 MINUTE) AS ToDate, TIMESTAMP '1900-01-01' AS ReferenceDate,
  0 AS ReferenceDateType, 0.0 AS Efficiency, 1.0 AS CostFactor, 15 AS DatasetId
FROM periods p
LEFT JOIN (VALUES (1, 'Run'), (2, 'Down')) AS s(StateId, Name) ON s.Name = p.TimeCategory
