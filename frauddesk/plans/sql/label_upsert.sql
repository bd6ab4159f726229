-- One row per event: fraud flag, first report time and distinct report days.
WITH events AS (SELECT DISTINCT eventId, transactionTime, transactionAmount FROM transactions),
per_event AS (
    SELECT eventId, min(reportedTime) AS first_reported_time, count(DISTINCT reportedTime) AS report_days
    FROM fraud_reports GROUP BY eventId
)
SELECT e.eventId, e.transactionTime, e.transactionAmount,
       CAST(CASE WHEN p.eventId IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_fraud_flag,
       p.first_reported_time,
       CAST(coalesce(p.report_days, 0) AS BIGINT) AS report_days
FROM events AS e LEFT JOIN per_event AS p ON p.eventId = e.eventId
