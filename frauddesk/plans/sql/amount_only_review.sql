-- Monthly ledger when the 10 largest transactions of each month are reviewed, with no model.
WITH events AS (
    SELECT DISTINCT eventId, transactionTime, transactionAmount FROM transactions
),
reported AS (
    SELECT DISTINCT eventId FROM fraud_reports
),
scored AS (
    SELECT e.eventId, e.transactionAmount AS score, e.transactionTime, e.transactionAmount,
           CASE WHEN r.eventId IS NULL THEN 0 ELSE 1 END AS is_fraud_flag,
           CAST(year(e.transactionTime) AS VARCHAR) || '_' || CAST(month(e.transactionTime) AS VARCHAR) AS year_month,
           12 * year(e.transactionTime) + month(e.transactionTime) - 1 AS month_index
    FROM events AS e LEFT JOIN reported AS r ON r.eventId = e.eventId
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
           sum(CASE WHEN review_rank > 10 THEN is_fraud_flag * round(transactionAmount * 100)::BIGINT ELSE 0 END) AS loss_cents
    FROM ranked
    GROUP BY year_month, month_index
),
ledger_out AS (
    SELECT *,
           (CAST(fraud_cents AS DOUBLE) / 100) * CAST(greatest(txn_count - 10, 0) AS DOUBLE) / CAST(txn_count AS DOUBLE) AS random_loss
    FROM ledger
)
SELECT year_month,
       CAST(txn_count AS BIGINT) AS txn_count,
       (CAST(txn_cents AS DOUBLE) / 100) AS txns_sum,
       CAST(fraud_count AS BIGINT) AS fraud_count,
       (CAST(fraud_cents AS DOUBLE) / 100) AS full_fraud_sum,
       (CAST(loss_cents AS DOUBLE) / 100) AS fraud_loss_sum,
       random_loss AS random_investigations_fraud_loss_sum
FROM ledger_out
