-- Rows and distinct events per posEntryMode value of the extended transactions.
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
)
SELECT CAST(posEntryMode AS VARCHAR) AS category, CAST(count(*) AS BIGINT) AS per_cat_count,
       CAST(count(DISTINCT eventId) AS BIGINT) AS distinct_per_cat_count
FROM extended
GROUP BY 1
