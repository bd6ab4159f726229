-- Per month but the first, fraud prevented by reviewing arriving events whose trees_v2 score reaches the 120th
-- highest score of the month before, at most 120 of them.
WITH scored AS (
    SELECT DISTINCT s.eventId, s.score, t.transactionTime, round(t.transactionAmount * 100)::BIGINT AS cents,
           s.eventId IN (SELECT eventId FROM fraud_reports) AS fraud, date_trunc('month', t.transactionTime) AS month_start
    FROM model_scores AS s JOIN transactions AS t ON t.eventId = s.eventId
    WHERE s.modelName = 'trees_v2'
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY score DESC, eventId) AS place FROM scored
),
months AS (
    SELECT month_start,
           lag(min(score) FILTER (place <= 120)) OVER (ORDER BY month_start) AS threshold,
           count(*) FILTER (fraud) AS fraud_count,
           coalesce(sum(cents) FILTER (fraud), 0) AS fraud_cents,
           coalesce(sum(cents) FILTER (fraud AND place <= 120), 0) AS hindsight_cents
    FROM ranked GROUP BY month_start
),
arrivals AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.month_start ORDER BY transactionTime, eventId) AS arrival
    FROM scored AS s JOIN months AS m ON m.month_start = s.month_start
    WHERE s.score >= m.threshold
),
reviewed AS (
    SELECT month_start, count(*) AS n, coalesce(sum(cents) FILTER (fraud), 0) AS cents FROM arrivals WHERE arrival <= 120 GROUP BY month_start
)
SELECT CAST(year(m.month_start) AS VARCHAR) || '_' || CAST(month(m.month_start) AS VARCHAR) AS year_month,
       threshold,
       coalesce(r.n, 0) AS reviewed_count,
       fraud_count,
       CAST(fraud_cents AS DOUBLE) / 100 AS full_fraud_sum,
       CAST(coalesce(r.cents, 0) AS DOUBLE) / 100 AS prevented_sum,
       CAST(hindsight_cents AS DOUBLE) / 100 AS hindsight_prevented_sum
FROM months AS m LEFT JOIN reviewed AS r ON r.month_start = m.month_start
WHERE threshold IS NOT NULL
