-- The fraud reports as delivered, typed.
SELECT CAST(reportedTime AS TIMESTAMP) AS reportedTime, CAST(eventId AS VARCHAR) AS eventId FROM fraud_reports
