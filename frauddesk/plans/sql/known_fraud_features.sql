-- Per event, the earlier events of its merchant, category and account, and those reported on an earlier day.
WITH events AS (
    SELECT DISTINCT eventId, transactionTime AS t, merchantId, mcc, accountNumber FROM transactions
),
frauds AS (
    SELECT e.*, min(date_trunc('day', r.reportedTime)) + INTERVAL 1 DAY AS known
    FROM events AS e JOIN fraud_reports AS r ON r.eventId = e.eventId
    GROUP BY ALL
),
counted AS (
    SELECT *,
           count(*) OVER (PARTITION BY merchantId ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS merchant_events,
           count(*) OVER (PARTITION BY mcc ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS mcc_events,
           count(*) OVER (PARTITION BY accountNumber ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS account_events
    FROM events
)
SELECT c.eventId,
       merchant_events,
       (SELECT count(*) FROM frauds AS f WHERE f.merchantId = c.merchantId AND f.t < c.t AND f.known <= c.t) AS merchant_frauds,
       mcc_events,
       (SELECT count(*) FROM frauds AS f WHERE f.mcc = c.mcc AND f.t < c.t AND f.known <= c.t) AS mcc_frauds,
       account_events,
       (SELECT count(*) FROM frauds AS f WHERE f.accountNumber = c.accountNumber AND f.t < c.t AND f.known <= c.t) AS account_frauds
FROM counted AS c
