-- Merchants used by defrauded accounts in the 30 days before their first fraud, against accounts never defrauded.
WITH victims AS (
    SELECT accountNumber, min(transactionTime) AS fraud_time
    FROM transactions WHERE eventId IN (SELECT eventId FROM fraud_reports)
    GROUP BY accountNumber
),
exposed AS (
    SELECT merchantId, count(DISTINCT t.accountNumber) AS victim_accounts
    FROM transactions AS t JOIN victims AS v ON v.accountNumber = t.accountNumber
    WHERE transactionTime < fraud_time AND transactionTime >= fraud_time - INTERVAL 720 HOURS
    GROUP BY merchantId
),
others AS (
    SELECT merchantId, accountNumber FROM transactions WHERE accountNumber NOT IN (SELECT accountNumber FROM victims)
),
other_counts AS (
    SELECT merchantId, count(DISTINCT accountNumber) AS other_accounts FROM others GROUP BY merchantId
),
shares AS (
    SELECT e.merchantId, victim_accounts, coalesce(other_accounts, 0) AS other_accounts,
           victim_accounts / (SELECT count(*) FROM victims) AS victim_share,
           coalesce(other_accounts, 0) / nullif((SELECT count(DISTINCT accountNumber) FROM others), 0) AS other_share
    FROM exposed AS e LEFT JOIN other_counts AS o ON o.merchantId = e.merchantId
)
SELECT *, victim_share / nullif(other_share, 0) AS lift FROM shares
