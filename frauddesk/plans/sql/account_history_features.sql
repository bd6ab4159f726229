-- Per event, what its card account did before it: number and value of events in the last 24 hours and 7 days,
-- seconds since the previous event, and whether merchant and country are new to the account.
WITH events AS (
    SELECT DISTINCT eventId, transactionTime AS t, accountNumber, merchantId, merchantCountry,
           round(transactionAmount * 100)::BIGINT AS cents
    FROM transactions
),
spans AS (
    SELECT *,
           count(*) OVER day AS n_day, sum(cents) OVER day AS cents_day,
           count(*) OVER week AS n_week, sum(cents) OVER week AS cents_week,
           max(t) OVER earlier AS previous,
           min(t) OVER (PARTITION BY accountNumber, merchantId) AS first_merchant,
           min(t) OVER (PARTITION BY accountNumber, merchantCountry) AS first_country
    FROM events
    WINDOW day AS (PARTITION BY accountNumber ORDER BY t RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           week AS (PARTITION BY accountNumber ORDER BY t RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
           earlier AS (PARTITION BY accountNumber ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
)
SELECT eventId,
       n_day AS txn_count_24h,
       CAST(coalesce(cents_day, 0) AS DOUBLE) / 100 AS amount_24h,
       n_week AS txn_count_7d,
       CAST(coalesce(cents_week, 0) AS DOUBLE) / 100 AS amount_7d,
       CAST(epoch_us(t) - epoch_us(previous) AS DOUBLE) / 1e6 AS seconds_since_previous,
       CAST(t = first_merchant AS INTEGER) AS new_merchant,
       CAST(t = first_country AS INTEGER) AS new_country
FROM spans
