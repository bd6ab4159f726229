-- Every delivered row with its side of the salted-hash split (30% validation).
WITH keyed AS (
    SELECT *,
           row_number() OVER (
               ORDER BY ('0x' || substr(md5(CAST(transactionTime AS VARCHAR) || eventId || '42fish'), 1, 15))::BIGINT, eventId
           ) AS random_row_order,
           count(*) OVER () AS n
    FROM transactions
),
split AS (
    SELECT eventId, transactionTime, accountNumber, merchantId, mcc, merchantCountry, merchantZip,
           posEntryMode, transactionAmount, availableCash,
           CASE WHEN random_row_order <= floor(n * CAST(0.3 AS DOUBLE)) THEN 'validate' ELSE 'train' END AS split
    FROM keyed
)
SELECT * FROM split
