-- Fraud rate of each event's merchant among the events of the other four folds, with 100 events at the overall rate.
WITH events AS (
    SELECT DISTINCT eventId, coalesce(merchantId, 'NULL') AS category,
           eventId IN (SELECT eventId FROM fraud_reports) AS fraud,
           (('0x' || substr(md5(eventId || 'folds'), 1, 15))::BIGINT % 5)::INTEGER AS fold
    FROM transactions
),
folds AS (SELECT DISTINCT fold FROM events),
overall AS (
    SELECT f.fold, count(*) FILTER (WHERE fraud) / count(*) AS rate FROM folds AS f JOIN events AS e ON e.fold <> f.fold GROUP BY f.fold
),
others AS (
    SELECT e.category, f.fold, count(*) AS n, count(*) FILTER (WHERE fraud) AS frauds
    FROM folds AS f JOIN events AS e ON e.fold <> f.fold GROUP BY e.category, f.fold
)
SELECT eventId, category, fold, (coalesce(frauds, 0) + 100 * rate) / (coalesce(n, 0) + 100) AS fraud_rate
FROM events JOIN overall USING (fold) LEFT JOIN others USING (category, fold)
