-- Per model and month with transactions: events, events scored, and the share scored.
WITH events AS (
    SELECT DISTINCT eventId,
           CAST(year(transactionTime) AS VARCHAR) || '_' || CAST(month(transactionTime) AS VARCHAR) AS year_month
    FROM transactions
),
per_month AS (SELECT year_month, count(*) AS txn_events FROM events GROUP BY year_month),
models AS (SELECT DISTINCT modelName FROM model_scores),
scored AS (
    SELECT s.modelName, e.year_month, count(*) AS scored_events
    FROM (SELECT DISTINCT modelName, eventId FROM model_scores) AS s
    JOIN events AS e ON e.eventId = s.eventId
    GROUP BY s.modelName, e.year_month
)
SELECT m.modelName, p.year_month, CAST(p.txn_events AS BIGINT) AS txn_events,
       CAST(coalesce(s.scored_events, 0) AS BIGINT) AS scored_events,
       CAST(coalesce(s.scored_events, 0) AS DOUBLE) / CAST(p.txn_events AS DOUBLE) AS coverage
FROM models AS m CROSS JOIN per_month AS p
LEFT JOIN scored AS s ON s.modelName = m.modelName AND s.year_month = p.year_month
