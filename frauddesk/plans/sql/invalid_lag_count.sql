-- Report rows, and those dated before their transaction.
WITH extended AS (
    SELECT t.eventId, t.transactionTime,
           year(t.transactionTime) AS txn_year,
           month(t.transactionTime) AS txn_month,
           dayofmonth(t.transactionTime) AS txn_day_of_month,
           dayofweek(t.transactionTime) AS txn_day_of_week,
           hour(t.transactionTime) AS txn_hour,
           minute(t.transactionTime) AS txn_minute,
           second(t.transactionTime) AS txn_second,
           t.accountNumber, t.merchantId, t.mcc, t.merchantCountry, t.merchantZip, t.posEntryMode,
           t.transactionAmount, t.availableCash, r.reportedTime
    FROM transactions AS t
    LEFT JOIN fraud_reports AS r ON r.eventId = t.eventId
),
first AS (SELECT min(transactionTime) AS t0 FROM extended),
lags AS (
    SELECT eventId, transactionTime, reportedTime,
           CAST(24 * date_diff('day', CAST(t0 AS DATE), CAST(transactionTime AS DATE))
                + hour(transactionTime) - hour(t0) AS BIGINT) AS hours_since_min,
           CAST(12 * (year(reportedTime) - year(transactionTime)) + month(reportedTime) - month(transactionTime) AS BIGINT)
               AS difference_months,
           CAST(date_diff('day', CAST(transactionTime AS DATE), CAST(reportedTime AS DATE)) AS BIGINT) AS difference_days,
           CAST(24 * date_diff('day', CAST(transactionTime AS DATE), CAST(reportedTime AS DATE))
                + hour(reportedTime) - hour(transactionTime) AS BIGINT) AS difference_hours,
           CAST(60 * (24 * date_diff('day', CAST(transactionTime AS DATE), CAST(reportedTime AS DATE))
                + hour(reportedTime) - hour(transactionTime)) + minute(reportedTime) - minute(transactionTime) AS BIGINT)
               AS difference_minutes
    FROM extended, first
    WHERE reportedTime IS NOT NULL
)
SELECT CAST(count(*) AS BIGINT) AS report_rows,
       CAST(count(CASE WHEN difference_hours < 0 THEN 1 END) AS BIGINT) AS invalid_rows
FROM lags
