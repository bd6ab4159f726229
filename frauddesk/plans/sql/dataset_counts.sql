-- Rows, rows the split sends to validation, their share, and reported rows and events.
WITH reported AS (SELECT DISTINCT eventId FROM fraud_reports),
agg AS (
    SELECT count(*) AS row_count, count(r.eventId) AS fraud_rows, count(DISTINCT r.eventId) AS fraud_events
    FROM transactions AS t LEFT JOIN reported AS r ON r.eventId = t.eventId
)
SELECT CAST(row_count AS BIGINT) AS row_count,
       CAST(floor(row_count * CAST(0.3 AS DOUBLE)) AS BIGINT) AS validation_rows,
       CASE WHEN row_count > 0 THEN floor(row_count * CAST(0.3 AS DOUBLE)) / row_count END AS validation_share,
       CAST(fraud_rows AS BIGINT) AS fraud_rows,
       CAST(fraud_events AS BIGINT) AS fraud_events
FROM agg
