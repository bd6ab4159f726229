-- Per deployed model and month: precision, recall and value recall of top-120 review.
WITH scores AS (
    SELECT DISTINCT modelName, eventId, score FROM model_scores 
),
events AS (
    SELECT DISTINCT eventId, transactionTime, transactionAmount FROM transactions
),
reported AS (
    SELECT DISTINCT eventId FROM fraud_reports
),
scored AS (
    SELECT s.modelName, s.eventId, s.score, e.transactionTime, e.transactionAmount,
           CASE WHEN r.eventId IS NULL THEN 0 ELSE 1 END AS is_fraud_flag,
           CAST(year(e.transactionTime) AS VARCHAR) || '_' || CAST(month(e.transactionTime) AS VARCHAR) AS year_month,
           12 * year(e.transactionTime) + month(e.transactionTime) - 1 AS month_index
    FROM scores AS s
    JOIN events AS e ON e.eventId = s.eventId
    LEFT JOIN reported AS r ON r.eventId = s.eventId
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY modelName, year_month ORDER BY score DESC, eventId) AS review_rank,
           is_fraud_flag * round(transactionAmount * 100)::BIGINT AS value_cents
    FROM scored
),
m AS (
    SELECT modelName, year_month, count(*) AS txn_count, sum(is_fraud_flag) AS fraud_count,
           sum(value_cents) AS fraud_cents,
           count(CASE WHEN review_rank <= 120 THEN 1 END) AS reviewed,
           coalesce(sum(CASE WHEN review_rank <= 120 THEN is_fraud_flag END), 0) AS reviewed_frauds,
           coalesce(sum(CASE WHEN review_rank <= 120 THEN value_cents END), 0) AS caught_cents
    FROM ranked GROUP BY modelName, year_month
)
SELECT modelName, year_month, CAST(txn_count AS BIGINT) AS txn_count, CAST(reviewed AS BIGINT) AS reviewed,
       CAST(reviewed_frauds AS BIGINT) AS reviewed_frauds,
       CASE WHEN reviewed > 0 THEN CAST(reviewed_frauds AS DOUBLE) / reviewed END AS precision,
       CASE WHEN fraud_count > 0 THEN CAST(reviewed_frauds AS DOUBLE) / fraud_count END AS recall,
       CASE WHEN fraud_cents <> 0 THEN CAST(caught_cents AS DOUBLE) / fraud_cents END AS value_recall
FROM m
