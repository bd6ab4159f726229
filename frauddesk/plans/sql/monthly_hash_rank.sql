-- Rows numbered within each month in salted-hash order.
SELECT eventId, CAST(year(transactionTime) AS INTEGER) AS txn_year, CAST(month(transactionTime) AS INTEGER) AS txn_month,
       CAST(row_number() OVER (PARTITION BY year(transactionTime), month(transactionTime)
                               ORDER BY ('0x' || substr(md5(eventId || '42fish5454~'), 1, 15))::BIGINT, eventId) AS BIGINT) AS selection_order
FROM transactions
