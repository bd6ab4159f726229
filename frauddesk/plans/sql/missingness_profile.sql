-- Rows, NULLs and percent NULL of each transaction column.
WITH m AS (
SELECT 'eventId' AS column_name, count(*) AS row_count, count(*) - count(eventId) AS missing_count FROM transactions
UNION ALL
SELECT 'transactionTime' AS column_name, count(*) AS row_count, count(*) - count(transactionTime) AS missing_count FROM transactions
UNION ALL
SELECT 'accountNumber' AS column_name, count(*) AS row_count, count(*) - count(accountNumber) AS missing_count FROM transactions
UNION ALL
SELECT 'merchantId' AS column_name, count(*) AS row_count, count(*) - count(merchantId) AS missing_count FROM transactions
UNION ALL
SELECT 'mcc' AS column_name, count(*) AS row_count, count(*) - count(mcc) AS missing_count FROM transactions
UNION ALL
SELECT 'merchantCountry' AS column_name, count(*) AS row_count, count(*) - count(merchantCountry) AS missing_count FROM transactions
UNION ALL
SELECT 'merchantZip' AS column_name, count(*) AS row_count, count(*) - count(merchantZip) AS missing_count FROM transactions
UNION ALL
SELECT 'posEntryMode' AS column_name, count(*) AS row_count, count(*) - count(posEntryMode) AS missing_count FROM transactions
UNION ALL
SELECT 'transactionAmount' AS column_name, count(*) AS row_count, count(*) - count(transactionAmount) AS missing_count FROM transactions
UNION ALL
SELECT 'availableCash' AS column_name, count(*) AS row_count, count(*) - count(availableCash) AS missing_count FROM transactions
)
SELECT column_name, CAST(row_count AS BIGINT) AS row_count, CAST(missing_count AS BIGINT) AS missing_count,
       CASE WHEN row_count > 0 THEN 100.0 * missing_count / row_count END AS missing_percent
FROM m
