-- Per feature and month, the distance of its distribution from that of the first twelve months.
WITH events AS (
    SELECT DISTINCT eventId, date_trunc('month', transactionTime) AS month_start, posEntryMode, mcc, merchantCountry,
           merchantZip, transactionAmount, availableCash
    FROM transactions
),
months AS (
    SELECT month_start, count(*) AS n, row_number() OVER (ORDER BY month_start) <= 12 AS in_baseline FROM events GROUP BY month_start
),
baseline AS (
    SELECT sum(n) AS n FROM months WHERE in_baseline
),
texts AS (
    SELECT month_start, unnest([{'f': 'posEntryMode', 'v': posEntryMode}, {'f': 'mcc', 'v': mcc},
                                {'f': 'merchantCountry', 'v': merchantCountry}, {'f': 'merchantZip', 'v': merchantZip}]) AS x
    FROM events
),
text_counts AS (
    SELECT x.f AS feature, coalesce('=' || x.v, 'missing') AS v, month_start, count(*) AS c FROM texts GROUP BY ALL
),
numbers AS (
    SELECT month_start, unnest([{'f': 'transactionAmount', 'v': transactionAmount}, {'f': 'availableCash', 'v': availableCash}]) AS x
    FROM events
),
number_counts AS (
    SELECT x.f AS feature, x.v AS v, month_start, count(*) AS c FROM numbers GROUP BY ALL
),
text_grid AS (
    SELECT k.feature, m.month_start, m.n, coalesce(c.c, 0) / m.n AS share, k.b / (SELECT n FROM baseline) AS base
    FROM (SELECT feature, v, coalesce(sum(c) FILTER (in_baseline), 0) AS b
          FROM text_counts JOIN months USING (month_start) GROUP BY feature, v) AS k
    CROSS JOIN months AS m
    LEFT JOIN text_counts AS c ON c.feature = k.feature AND c.v = k.v AND c.month_start = m.month_start
),
number_grid AS (
    SELECT k.feature, m.month_start, m.n,
           sum(coalesce(c.c, 0)) OVER upto / m.n AS share, sum(k.b) OVER upto / (SELECT n FROM baseline) AS base
    FROM (SELECT feature, v, coalesce(sum(c) FILTER (in_baseline), 0) AS b
          FROM number_counts JOIN months USING (month_start) GROUP BY feature, v) AS k
    CROSS JOIN months AS m
    LEFT JOIN number_counts AS c ON c.feature = k.feature AND c.v = k.v AND c.month_start = m.month_start
    WINDOW upto AS (PARTITION BY k.feature, m.month_start ORDER BY k.v)
),
report AS (
    SELECT feature, month_start, n, sum(abs(share - base)) / 2 AS distance, coalesce(sum(share) FILTER (base = 0), 0) AS unseen
    FROM text_grid GROUP BY ALL
    UNION ALL
    SELECT feature, month_start, n, max(abs(share - base)), NULL FROM number_grid GROUP BY ALL
)
SELECT feature,
       CAST(year(month_start) AS VARCHAR) || '_' || CAST(month(month_start) AS VARCHAR) AS year_month,
       n AS event_count, distance, unseen AS unseen_share
FROM report
