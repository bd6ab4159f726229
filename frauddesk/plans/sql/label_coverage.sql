-- Percent of a 10% hash sample of rows (salt 'label-coverage') that carry a report.
WITH sample AS (
    SELECT eventId FROM transactions WHERE ('0x' || substr(md5(eventId || 'label-coverage'), 1, 15))::BIGINT < 115292150460684704
),
reported AS (SELECT DISTINCT eventId FROM fraud_reports),
agg AS (
    SELECT count(*) AS sampled_rows, count(r.eventId) AS reported_rows
    FROM sample AS s LEFT JOIN reported AS r ON r.eventId = s.eventId
)
SELECT CAST(sampled_rows AS BIGINT) AS sampled_rows, CAST(reported_rows AS BIGINT) AS reported_rows,
       CASE WHEN sampled_rows > 0 THEN 100.0 * reported_rows / sampled_rows END AS coverage_percent
FROM agg
