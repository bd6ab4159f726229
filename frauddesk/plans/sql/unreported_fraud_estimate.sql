-- Known frauds of each month, weighted by one over the share of frauds that are reported by their age.
WITH events AS (
    SELECT DISTINCT eventId, transactionTime AS t, round(transactionAmount * 100)::BIGINT AS cents FROM transactions
),
cut AS (SELECT max(t)::DATE + 1 AS c FROM events),
aged AS (
    SELECT e.*, r.first, c - t::DATE - 1 AS age, greatest(r.first - t::DATE, 0) AS lag, coalesce(r.first < c, false) AS known
    FROM events AS e CROSS JOIN cut
    LEFT JOIN (SELECT eventId, min(reportedTime)::DATE AS first FROM fraud_reports GROUP BY eventId) AS r ON r.eventId = e.eventId
),
known AS (SELECT age, lag, count(*) AS n FROM aged WHERE known GROUP BY ALL),
delays AS (
    SELECT j.lag AS j, 1 - sum(n) FILTER (WHERE k.lag = j.lag) / sum(n) AS kept
    FROM (SELECT DISTINCT lag FROM known) AS j JOIN known AS k ON k.lag <= j.lag AND j.lag <= k.age
    GROUP BY j.lag
),
shares AS (
    SELECT a.age, coalesce(product(d.kept), 1) AS share
    FROM (SELECT DISTINCT age FROM known) AS a LEFT JOIN delays AS d ON d.j > a.age
    GROUP BY a.age
)
SELECT CAST(year(t) AS VARCHAR) || '_' || CAST(month(t) AS VARCHAR) AS year_month,
       count(*) AS txn_count,
       count(*) FILTER (WHERE known) AS known_count,
       CASE WHEN coalesce(min(share) FILTER (WHERE known), 1) > 0 THEN coalesce(sum(1 / nullif(share, 0)) FILTER (WHERE known), 0) END AS estimated_count,
       CASE WHEN coalesce(min(share) FILTER (WHERE known), 1) > 0 THEN coalesce(sum(cents / 100 / nullif(share, 0)) FILTER (WHERE known), 0) END AS estimated_sum,
       count(first) AS reported_count
FROM aged LEFT JOIN shares USING (age)
GROUP BY ALL
