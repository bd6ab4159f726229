-- Unreported and reported rows per hour 0 to the greatest hour.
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
bins AS (SELECT b AS bin FROM range(0, (SELECT max(txn_hour) FROM extended) + 1) AS r(b))
SELECT CAST(bins.bin AS INTEGER) AS bin,
       CAST(count(CASE WHEN e.eventId IS NOT NULL AND e.reportedTime IS NULL THEN 1 END) AS BIGINT) AS non_target_count,
       CAST(count(CASE WHEN e.reportedTime IS NOT NULL THEN 1 END) AS BIGINT) AS target_count
FROM bins LEFT JOIN extended AS e ON e.txn_hour = bins.bin
GROUP BY bins.bin
