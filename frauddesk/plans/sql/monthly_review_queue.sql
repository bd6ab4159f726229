-- Each month's 120 highest trees_v2 scores, ties by event id: the review work list.
WITH scores AS (
    SELECT DISTINCT eventId, score FROM model_scores WHERE modelName = 'trees_v2'
),
events AS (
    SELECT DISTINCT eventId, transactionTime, transactionAmount FROM transactions
),
reported AS (
    SELECT DISTINCT eventId FROM fraud_reports
),
scored AS (
    SELECT s.eventId, s.score, e.transactionTime, e.transactionAmount,
           CASE WHEN r.eventId IS NULL THEN 0 ELSE 1 END AS is_fraud_flag,
           CAST(year(e.transactionTime) AS VARCHAR) || '_' || CAST(month(e.transactionTime) AS VARCHAR) AS year_month,
           12 * year(e.transactionTime) + month(e.transactionTime) - 1 AS month_index
    FROM scores AS s
    JOIN events AS e ON e.eventId = s.eventId
    LEFT JOIN reported AS r ON r.eventId = s.eventId
)
SELECT year_month, eventId, score, CAST(review_rank AS INTEGER) AS review_rank, transactionAmount,
       CAST(is_fraud_flag AS INTEGER) AS is_fraud_flag
FROM (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY score DESC, eventId) AS review_rank
    FROM scored
)
WHERE review_rank <= 120
