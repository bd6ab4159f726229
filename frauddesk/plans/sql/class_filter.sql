-- The reported-fraud rows of the extended transactions.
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
SELECT eventId, transactionTime,
       CAST(txn_year AS INTEGER) AS txn_year, CAST(txn_month AS INTEGER) AS txn_month,
       CAST(txn_day_of_month AS INTEGER) AS txn_day_of_month, CAST(txn_day_of_week AS INTEGER) AS txn_day_of_week,
       CAST(txn_hour AS INTEGER) AS txn_hour, CAST(txn_minute AS INTEGER) AS txn_minute,
       CAST(txn_second AS INTEGER) AS txn_second,
       accountNumber, merchantId, mcc, merchantCountry, merchantZip, posEntryMode,
       transactionAmount, availableCash, reportedTime
FROM extended
WHERE reportedTime IS NOT NULL
