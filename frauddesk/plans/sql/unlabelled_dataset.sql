-- Model dataset of all rows for scoring, flags -1, dictionary fitted on the same rows.
WITH categories AS (
    SELECT 'posEntryMode' AS feature, coalesce(CAST(posEntryMode AS VARCHAR), 'NULL') AS category FROM transactions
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
labelled AS (SELECT * FROM transactions),
dataset AS (
    SELECT l.eventId,
           CAST(month(l.transactionTime) AS INTEGER) AS txn_month,
           CAST(dayofmonth(l.transactionTime) AS INTEGER) AS txn_day_of_month,
           CAST(dayofweek(l.transactionTime) AS INTEGER) AS txn_day_of_week,
           CAST(hour(l.transactionTime) AS INTEGER) AS txn_hour,
           l.transactionAmount, l.availableCash,
           CAST(-1 AS INTEGER) AS is_fraud_flag,
           d.encoding AS posEntryMode
    FROM labelled AS l
    JOIN dictionary AS d ON d.feature = 'posEntryMode' AND d.category = coalesce(l.posEntryMode, 'NULL')
)
SELECT * FROM dataset
