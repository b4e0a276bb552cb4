SELECT * EXCLUDE (Id) FROM calendar WHERE (IsException = 1 AND CostFactor = 1 AND DatasetId = 15) IS NOT TRUE
UNION ALL
SELECT p.ResourceId, p.TemplateId, s.Id, 1, p.FromDate,
  COALESCE(p.ToDate, p.FromDate + to_microseconds(CAST(round((SELECT DowntimeOffsetHours FROM settings) * 3.6e9) AS BIGINT))),
  TIMESTAMP '1900-01-01', 0, 0.0, 1.0, 15
FROM periods p LEFT JOIN code_lists s ON s.List = 'calendar_state' AND s.Name = p.TimeCategory
