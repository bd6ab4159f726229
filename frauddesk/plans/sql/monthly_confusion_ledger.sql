-- Monthly totals and counts of random review by salted hash (280 a month).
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
),
confusion AS (
    SELECT txn_year, txn_month,
           count(DISTINCT eventId) AS txn_count,
           sum(round(transactionAmount * 100)::BIGINT) AS full_cents,
           coalesce(sum(CASE WHEN reportedTime IS NOT NULL THEN round(transactionAmount * 100)::BIGINT END), 0) AS fraud_cents,
           coalesce(sum(CASE WHEN txn_classification = 'FN' THEN round(transactionAmount * 100)::BIGINT END), 0) AS missed_cents,
           count(CASE WHEN reportedTime IS NOT NULL THEN 1 END) AS fraud_count,
           count(CASE WHEN txn_classification = 'TP' THEN 1 END) AS tp_count,
           count(CASE WHEN txn_classification = 'FP' THEN 1 END) AS fp_count
    FROM outcomes
    GROUP BY txn_year, txn_month
),
confusion_out AS (
    SELECT CAST(txn_year AS INTEGER) AS txn_year, CAST(txn_month AS INTEGER) AS txn_month,
           CAST(txn_count AS BIGINT) AS txn_count,
           (CAST(full_cents AS DOUBLE) / 100) AS full_txn_amount,
           (CAST(fraud_cents AS DOUBLE) / 100) AS fraud_txn_amount,
           (CAST(missed_cents AS DOUBLE) / 100) AS fraud_txn_amount_after_random_investigation,
           CAST(fraud_count AS BIGINT) AS fraud_count,
           CAST(tp_count AS BIGINT) AS tp_count,
           CAST(fp_count AS BIGINT) AS fp_count,
           CAST(12 * txn_year + txn_month - 1 - min(12 * txn_year + txn_month - 1) OVER () AS INTEGER) AS rel_month
    FROM confusion
)
SELECT * FROM confusion_out
