-- Cumulative-frequency encoding of posEntryMode fitted on the training rows of the default split.
WITH keyed AS (
    SELECT *,
           row_number() OVER (
               ORDER BY ('0x' || substr(md5(CAST(transactionTime AS VARCHAR) || eventId || '42fish'), 1, 15))::BIGINT, eventId
           ) AS random_row_order,
           count(*) OVER () AS n
    FROM transactions
),
split AS (
    SELECT eventId, transactionTime, accountNumber, merchantId, mcc, merchantCountry, merchantZip,
           posEntryMode, transactionAmount, availableCash,
           CASE WHEN random_row_order <= floor(n * CAST(0.3 AS DOUBLE)) THEN 'validate' ELSE 'train' END AS split
    FROM keyed
),
train AS (SELECT * FROM split WHERE split = 'train'),
categories AS (
    SELECT 'posEntryMode' AS feature, coalesce(CAST(posEntryMode AS VARCHAR), 'NULL') AS category FROM train
),
counts AS (
    SELECT feature, category, count(*) AS row_count FROM categories GROUP BY feature, category
),
dictionary AS (
    SELECT feature, category, CAST(row_count AS BIGINT) AS row_count,
           CAST(sum(row_count) OVER (PARTITION BY feature ORDER BY row_count DESC, category
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           / CAST(sum(row_count) OVER (PARTITION BY feature) AS DOUBLE) AS encoding
    FROM counts
)
SELECT feature, category, row_count, encoding FROM dictionary
