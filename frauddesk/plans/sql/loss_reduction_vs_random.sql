-- Mean monthly reduction of loss by trees_v2 top-36 review relative to random review of 36.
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
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY score DESC, eventId) AS review_rank
    FROM scored
),
ledger AS (
    SELECT year_month, month_index,
           count(*) AS txn_count,
           sum(round(transactionAmount * 100)::BIGINT) AS txn_cents,
           sum(is_fraud_flag) AS fraud_count,
           sum(is_fraud_flag * round(transactionAmount * 100)::BIGINT) AS fraud_cents,
           sum(CASE WHEN review_rank > 36 THEN is_fraud_flag * round(transactionAmount * 100)::BIGINT ELSE 0 END) AS loss_cents
    FROM ranked
    GROUP BY year_month, month_index
),
ledger_out AS (
    SELECT *,
           (CAST(fraud_cents AS DOUBLE) / 100) * CAST(greatest(txn_count - 36, 0) AS DOUBLE) / CAST(txn_count AS DOUBLE) AS random_loss
    FROM ledger
),
r AS (
    SELECT month_index, CASE WHEN random_loss <> 0 THEN 1.0 - (CAST(loss_cents AS DOUBLE) / 100) / random_loss END AS r FROM ledger_out
)
SELECT CAST(count(r) AS BIGINT) AS months,
       CASE WHEN count(r) > 0 THEN list_sum(list(r ORDER BY month_index) FILTER (WHERE r IS NOT NULL)) / count(r) END
           AS reduction_in_loss
FROM r
