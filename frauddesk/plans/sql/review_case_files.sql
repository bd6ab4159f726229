-- The monthly review list with each merchant's record and the account's events of the 30 days before.
WITH events AS (
    SELECT DISTINCT eventId, transactionTime AS t, merchantId, accountNumber, transactionAmount FROM transactions
),
known AS (
    SELECT eventId, date_trunc('day', min(reportedTime)) + INTERVAL 1 DAY AS known FROM fraud_reports GROUP BY eventId
),
scored AS (
    SELECT e.*, s.score, CAST(year(t) AS VARCHAR) || '_' || CAST(month(t) AS VARCHAR) AS year_month
    FROM (SELECT DISTINCT eventId, score FROM model_scores WHERE modelName = 'trees_v2') AS s JOIN events AS e USING (eventId)
),
queue AS (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY score DESC, eventId) AS review_rank
    FROM scored QUALIFY review_rank <= 120
),
record AS (
    SELECT q.eventId, count(*) AS merchant_events, count(*) FILTER (WHERE k.known <= q.t) AS merchant_frauds
    FROM queue AS q JOIN events AS e ON e.merchantId = q.merchantId AND e.t < q.t LEFT JOIN known AS k ON k.eventId = e.eventId
    GROUP BY q.eventId
),
history AS (
    SELECT q.eventId,
           list((e.eventId, e.t, e.merchantId, e.transactionAmount, CASE WHEN k.known <= q.t THEN 1 ELSE 0 END) ORDER BY e.t, e.eventId) AS history
    FROM queue AS q
    JOIN events AS e ON e.accountNumber = q.accountNumber AND e.t < q.t AND e.t >= q.t - INTERVAL 720 HOURS
    LEFT JOIN known AS k ON k.eventId = e.eventId
    GROUP BY q.eventId
)
SELECT year_month, review_rank::INTEGER AS review_rank, eventId, score, accountNumber, merchantId, transactionAmount,
       coalesce(merchant_events, 0) AS merchant_events, coalesce(merchant_frauds, 0) AS merchant_frauds, coalesce(history, []) AS history
FROM queue LEFT JOIN record USING (eventId) LEFT JOIN history USING (eventId)
