-- Counts of the known defects of delivered transactions and reports.
WITH t AS (
    SELECT CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT eventId) AS BIGINT) AS distinct_events,
           CAST(count(CASE WHEN merchantZip IS NULL THEN 1 END) AS BIGINT) AS null_zip_rows,
           CAST(count(CASE WHEN merchantZip = '0' THEN 1 END) AS BIGINT) AS zero_zip_rows,
           CAST(count(CASE WHEN posEntryMode IS NULL
                             OR posEntryMode NOT IN ('00', '01', '02', '05', '07', '80', '81', '90', '91') THEN 1 END) AS BIGINT)
               AS undocumented_entry_rows,
           CAST(count(CASE WHEN transactionAmount < 0 THEN 1 END) AS BIGINT) AS negative_amount_rows,
           CAST(count(CASE WHEN transactionAmount = 0 THEN 1 END) AS BIGINT) AS zero_amount_rows
    FROM transactions
),
events AS (SELECT DISTINCT eventId, transactionTime FROM transactions),
r AS (
    SELECT CAST(count(*) AS BIGINT) AS report_rows,
           CAST(count(CASE WHEN e.eventId IS NULL THEN 1 END) AS BIGINT) AS orphan_report_rows,
           CAST(count(CASE WHEN f.reportedTime < e.transactionTime THEN 1 END) AS BIGINT) AS early_report_rows
    FROM fraud_reports AS f LEFT JOIN events AS e ON e.eventId = f.eventId
)
SELECT row_count, distinct_events, row_count - distinct_events AS repeat_rows, null_zip_rows, zero_zip_rows,
       undocumented_entry_rows, negative_amount_rows, zero_amount_rows, report_rows, orphan_report_rows,
       early_report_rows
FROM t, r
