-- Histogram in 20 equal-width bins of distinct events per posEntryMode value.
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
profile AS (
    SELECT posEntryMode, CAST(count(DISTINCT eventId) AS DOUBLE) AS v FROM extended GROUP BY 1
),
stats AS (SELECT min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20 AS w FROM profile),
bins AS (
    SELECT b AS bin, lo + CAST(b AS DOUBLE) * w AS bin_low, lo + CAST(b + 1 AS DOUBLE) * w AS bin_high, lo, hi, w
    FROM stats, range(20) AS r(b)
)
SELECT CAST(bin AS INTEGER) AS bin, bin_low, bin_high,
       CAST((SELECT count(*) FROM profile AS p
             WHERE (w = 0 AND bin = 0)
                OR (w > 0 AND p.v >= bin_low AND (p.v < bin_high OR (bin = 19 AND p.v = hi)))) AS BIGINT) AS category_count
FROM bins
