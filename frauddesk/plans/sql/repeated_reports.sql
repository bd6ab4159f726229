-- Events reported more than once, with a summary of their reports.
SELECT eventId, CAST(count(*) AS BIGINT) AS report_rows, CAST(count(DISTINCT reportedTime) AS BIGINT) AS report_days,
       min(reportedTime) AS first_reported_time, max(reportedTime) AS last_reported_time
FROM fraud_reports
GROUP BY eventId
HAVING count(*) >= 2
