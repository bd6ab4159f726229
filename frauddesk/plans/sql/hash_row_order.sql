-- Every row numbered 1..n in the split's salted-hash order.
SELECT eventId, transactionTime,
       CAST(row_number() OVER (ORDER BY ('0x' || substr(md5(CAST(transactionTime AS VARCHAR) || eventId || '42fish'), 1, 15))::BIGINT, eventId) AS BIGINT)
           AS random_row_order
FROM transactions
