-- Value prevented by one trees_v2 threshold that at most 1,440 events of all months reach, and by equal monthly shares.
WITH scored AS (
    SELECT DISTINCT s.eventId, s.score, round(t.transactionAmount * 100)::BIGINT AS cents,
           s.eventId IN (SELECT eventId FROM fraud_reports) AS fraud,
           CAST(year(t.transactionTime) AS VARCHAR) || '_' || CAST(month(t.transactionTime) AS VARCHAR) AS year_month
    FROM model_scores AS s JOIN transactions AS t ON t.eventId = s.eventId
    WHERE s.modelName = 'trees_v2'
),
counted AS (SELECT score, count(*) OVER (ORDER BY score DESC) AS reviewed FROM scored),
cut AS (SELECT min(score) AS threshold FROM counted WHERE reviewed <= 1440),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY score DESC, eventId) AS place,
           1440 // (SELECT count(DISTINCT year_month) FROM scored) AS share
    FROM scored
)
SELECT year_month, threshold,
       count(*) FILTER (WHERE score >= threshold) AS reviewed_count,
       count(*) FILTER (WHERE fraud) AS fraud_count,
       CAST(coalesce(sum(cents) FILTER (WHERE fraud), 0) AS DOUBLE) / 100 AS full_fraud_sum,
       CAST(coalesce(sum(cents) FILTER (WHERE fraud AND score >= threshold), 0) AS DOUBLE) / 100 AS prevented_sum,
       CAST(coalesce(sum(cents) FILTER (WHERE fraud AND place <= share), 0) AS DOUBLE) / 100 AS equal_share_prevented_sum
FROM ranked CROSS JOIN cut GROUP BY year_month, threshold
