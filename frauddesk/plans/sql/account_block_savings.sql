-- Per month, fraud prevented and genuine spending stopped by blocking an account for 14 days after a known fraud.
WITH first_reports AS (
    SELECT eventId, min(reportedTime) AS reported FROM fraud_reports GROUP BY eventId
),
events AS (
    SELECT DISTINCT t.eventId, t.accountNumber, CAST(t.transactionTime AS DATE) AS day,
           round(t.transactionAmount * 100)::BIGINT AS cents, CAST(r.reported AS DATE) AS reported
    FROM transactions AS t LEFT JOIN first_reports AS r ON r.eventId = t.eventId
),
known AS (
    SELECT accountNumber, greatest(day, reported) AS known_day FROM events WHERE reported IS NOT NULL
),
marked AS (
    SELECT *, reported IS NOT NULL AS fraud,
           EXISTS (SELECT 1 FROM known AS k WHERE k.accountNumber = e.accountNumber AND e.day - k.known_day BETWEEN 1 AND 14) AS blocked
    FROM events AS e
)
SELECT CAST(year(day) AS VARCHAR) || '_' || CAST(month(day) AS VARCHAR) AS year_month,
       count(*) AS txn_count,
       count(*) FILTER (fraud) AS fraud_count,
       CAST(coalesce(sum(cents) FILTER (fraud), 0) AS DOUBLE) / 100 AS full_fraud_sum,
       count(*) FILTER (fraud AND blocked) AS blocked_fraud_count,
       CAST(coalesce(sum(cents) FILTER (fraud AND blocked), 0) AS DOUBLE) / 100 AS blocked_fraud_sum,
       count(*) FILTER (blocked AND NOT fraud) AS blocked_genuine_count,
       CAST(coalesce(sum(cents) FILTER (blocked AND NOT fraud), 0) AS DOUBLE) / 100 AS blocked_genuine_sum
FROM marked
GROUP BY ALL
