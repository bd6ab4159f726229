-- TP/FP/FN/TN of each extended row when 280 rows a month, in salted hash order, are reviewed.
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
numbered AS (
    SELECT eventId, txn_year, txn_month, transactionAmount, reportedTime,
           row_number() OVER (
               PARTITION BY txn_year, txn_month
               ORDER BY ('0x' || substr(md5(eventId || '42fish5454~'), 1, 15))::BIGINT, eventId, reportedTime NULLS FIRST
           ) AS investigate_selection_order
    FROM extended
),
outcomes AS (
    SELECT *,
           CASE WHEN investigate_selection_order <= 280 AND reportedTime IS NOT NULL THEN 'TP'
                WHEN investigate_selection_order <= 280 THEN 'FP'
                WHEN reportedTime IS NOT NULL THEN 'FN'
                ELSE 'TN' END AS txn_classification
    FROM numbered
)
SELECT eventId, CAST(txn_year AS INTEGER) AS txn_year, CAST(txn_month AS INTEGER) AS txn_month,
       transactionAmount, reportedTime, CAST(investigate_selection_order AS BIGINT) AS investigate_selection_order,
       txn_classification
FROM outcomes
