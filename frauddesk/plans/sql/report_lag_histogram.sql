-- Report rows and events per day lag from transaction date to report date, with the cumulative share.
WITH events AS (SELECT DISTINCT eventId, transactionTime FROM transactions),
lagged AS (
    SELECT f.eventId, CAST(date_diff('day', CAST(e.transactionTime AS DATE), CAST(f.reportedTime AS DATE)) AS INTEGER) AS lag_days
    FROM fraud_reports AS f JOIN events AS e ON e.eventId = f.eventId
),
per_lag AS (
    SELECT lag_days, count(*) AS report_rows, count(DISTINCT eventId) AS events FROM lagged GROUP BY lag_days
)
SELECT lag_days, CAST(report_rows AS BIGINT) AS report_rows, CAST(events AS BIGINT) AS events,
       CAST(sum(report_rows) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
       / CAST(sum(report_rows) OVER () AS DOUBLE) AS cumulative_share
FROM per_lag
