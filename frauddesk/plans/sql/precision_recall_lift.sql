-- Precision, recall and lift of every deployed model at each distinct score threshold.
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
per_score AS (
    SELECT modelName, score, count(*) AS n_rows, sum(is_fraud_flag) AS n_pos FROM scored GROUP BY modelName, score
),
totals AS (
    SELECT modelName, sum(n_rows) AS n, sum(n_pos) AS p FROM per_score GROUP BY modelName
),
curve AS (
    SELECT s.modelName, s.score,
           sum(n_rows) OVER (PARTITION BY s.modelName ORDER BY s.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS predicted,
           sum(n_pos) OVER (PARTITION BY s.modelName ORDER BY s.score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp
    FROM per_score AS s
)
SELECT c.modelName, c.score AS threshold,
       CAST(c.tp AS DOUBLE) / CAST(t.p AS DOUBLE) AS recall,
       CAST(c.tp AS DOUBLE) / CAST(c.predicted AS DOUBLE) AS precision,
       (CAST(c.tp AS DOUBLE) / CAST(c.predicted AS DOUBLE)) / (CAST(t.p AS DOUBLE) / CAST(t.n AS DOUBLE)) AS lift
FROM curve AS c JOIN totals AS t ON t.modelName = c.modelName
WHERE t.p > 0
UNION ALL
SELECT modelName, CAST(NULL AS DOUBLE), 0.0, 1.0, CAST(n AS DOUBLE) / CAST(p AS DOUBLE)
FROM totals WHERE p > 0
