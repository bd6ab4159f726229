-- Report rows naming an event absent from the transactions.
SELECT f.reportedTime, f.eventId
FROM fraud_reports AS f
WHERE NOT EXISTS (SELECT 1 FROM transactions AS t WHERE t.eventId = f.eventId)
