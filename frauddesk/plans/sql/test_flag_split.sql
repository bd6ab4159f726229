-- Rows whose salted-hash number is strictly below n * 0.3 (exact) are test rows.
WITH keyed AS (
    SELECT eventId, transactionTime, transactionAmount,
           row_number() OVER (ORDER BY ('0x' || substr(md5(eventId || '76yg6acbvbj92piyh'), 1, 15))::BIGINT, eventId) AS rn,
           count(*) OVER () AS n
    FROM transactions
)
SELECT eventId, transactionTime, transactionAmount,
       CAST(CASE WHEN rn < n * 0.300000 THEN 1 ELSE 0 END AS INTEGER) AS is_test_flag
FROM keyed
