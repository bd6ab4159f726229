-- Class-times-amount weights of the training model dataset.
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
),
labelled AS (
    SELECT t.*, r.reportedTime FROM train AS t LEFT JOIN fraud_reports AS r ON r.eventId = t.eventId
),
dataset AS (
    SELECT l.eventId,
           CAST(month(l.transactionTime) AS INTEGER) AS txn_month,
           CAST(dayofmonth(l.transactionTime) AS INTEGER) AS txn_day_of_month,
           CAST(dayofweek(l.transactionTime) AS INTEGER) AS txn_day_of_week,
           CAST(hour(l.transactionTime) AS INTEGER) AS txn_hour,
           l.transactionAmount, l.availableCash,
           CAST(CASE WHEN l.reportedTime IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_fraud_flag,
           d.encoding AS posEntryMode
    FROM labelled AS l
    JOIN dictionary AS d ON d.feature = 'posEntryMode' AND d.category = coalesce(l.posEntryMode, 'NULL')
),
c AS (SELECT avg(CAST(is_fraud_flag AS DOUBLE)) AS p, max(transactionAmount) AS m FROM dataset)
SELECT eventId, is_fraud_flag, transactionAmount,
       abs((CAST(is_fraud_flag AS DOUBLE) / p) * transactionAmount / m + (1.0 - CAST(is_fraud_flag AS DOUBLE))) AS weight
FROM dataset, c
