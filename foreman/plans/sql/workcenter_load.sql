-- uses: order_info_feed
SELECT Workcenter, CAST(date_trunc('week', DueDate) AS DATE) AS DueWeek, COUNT(*) AS Operations, SUM(FixedDuration) AS LoadDays
FROM (SELECT DISTINCT Workcenter, EntryPrimaryKey, DueDate, FixedDuration FROM order_info_feed WHERE EntryStatusId <> 'Complete')
GROUP BY ALL
