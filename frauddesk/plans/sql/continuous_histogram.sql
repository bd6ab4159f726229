-- Unreported and reported rows in 99 shared equal-width bins of transactionAmount.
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
stats AS (SELECT min(transactionAmount) - 1e-6 AS lo, max(transactionAmount) + 1e-6 AS hi FROM extended),
bins AS (
    SELECT b AS bin,
           lo + CAST(b AS DOUBLE) * (hi - lo) / 99.0 AS e0,
           lo + CAST(b + 1 AS DOUBLE) * (hi - lo) / 99.0 AS e1
    FROM stats, range(99) AS r(b)
)
SELECT CAST(bin AS INTEGER) AS bin, (e0 + e1) / 2 AS midpoint,
       CAST(count(CASE WHEN x.eventId IS NOT NULL AND x.reportedTime IS NULL THEN 1 END) AS BIGINT) AS non_target_count,
       CAST(count(CASE WHEN x.reportedTime IS NOT NULL THEN 1 END) AS BIGINT) AS target_count
FROM bins LEFT JOIN extended AS x
    ON x.transactionAmount >= bins.e0 AND (x.transactionAmount < bins.e1 OR (bins.bin = 98 AND x.transactionAmount <= bins.e1))
GROUP BY bin, e0, e1
