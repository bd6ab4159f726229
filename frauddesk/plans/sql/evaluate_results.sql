-- One-row summary of trees_v2 top-120 monthly review against random review.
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
           sum(CASE WHEN review_rank > 120 THEN is_fraud_flag * round(transactionAmount * 100)::BIGINT ELSE 0 END) AS loss_cents
    FROM ranked
    GROUP BY year_month, month_index
),
ledger_out AS (
    SELECT *,
           (CAST(fraud_cents AS DOUBLE) / 100) * CAST(greatest(txn_count - 120, 0) AS DOUBLE) / CAST(txn_count AS DOUBLE) AS random_loss
    FROM ledger
),
summary AS (
    SELECT avg(CAST(fraud_count AS DOUBLE)) AS average_fraud_count,
           avg(CAST(txn_count AS DOUBLE)) AS average_txn_count,
           list(year_month ORDER BY month_index) AS month_list,
           sum(txn_cents) AS txn_cents,
           sum(fraud_cents) AS fraud_cents,
           sum(loss_cents) AS loss_cents,
           list_sum(list(random_loss ORDER BY month_index)) AS baseline_fraud_loss
    FROM ledger_out
    
)
SELECT CAST(120 AS INTEGER) AS monthly_investigative_capacity,
       average_fraud_count,
       average_txn_count,
       month_list,
       (CAST(txn_cents AS DOUBLE) / 100) AS full_txns_amount,
       (CAST(fraud_cents AS DOUBLE) / 100) AS full_fraud,
       (CAST(loss_cents AS DOUBLE) / 100) AS fraud_loss,
       baseline_fraud_loss,
       (CAST(fraud_cents - loss_cents AS DOUBLE) / 100) AS prevented_fraud_loss,
       (CAST(fraud_cents AS DOUBLE) / 100) - baseline_fraud_loss AS baseline_prevented_fraud_loss,
       CASE WHEN (CAST(fraud_cents AS DOUBLE) / 100) - baseline_fraud_loss = 0 THEN NULL
            ELSE (CAST(fraud_cents - loss_cents AS DOUBLE) / 100) / ((CAST(fraud_cents AS DOUBLE) / 100) - baseline_fraud_loss) END
           AS relative_prevented_loss
FROM summary
