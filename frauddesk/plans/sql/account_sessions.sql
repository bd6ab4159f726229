-- Runs of an account's events with at most 30 minutes between neighbours.
WITH events AS (
    SELECT DISTINCT t.eventId, transactionTime AS t, accountNumber, merchantId, round(transactionAmount * 100)::BIGINT AS cents,
           t.eventId IN (SELECT eventId FROM fraud_reports) AS fraud
    FROM transactions AS t
),
marked AS (
    SELECT *, coalesce(t - lag(t) OVER earlier > INTERVAL 30 MINUTES, true) AS starts
    FROM events WINDOW earlier AS (PARTITION BY accountNumber ORDER BY t, eventId)
),
numbered AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY accountNumber ORDER BY t, eventId ROWS UNBOUNDED PRECEDING) AS session
    FROM marked
)
SELECT accountNumber, min(t) AS session_start, max(t) AS session_end, count(*) AS txn_count, count(DISTINCT merchantId) AS merchant_count,
       CAST(sum(cents) AS DOUBLE) / 100 AS amount_sum, count(*) FILTER (WHERE fraud) AS fraud_count
FROM numbered GROUP BY accountNumber, session
