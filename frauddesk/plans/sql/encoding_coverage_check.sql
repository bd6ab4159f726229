-- Categories of four features that the stored dictionary lacks, with their row counts.
WITH categories AS (
    SELECT 'posEntryMode' AS feature, coalesce(posEntryMode, 'NULL') AS category FROM transactions
    UNION ALL SELECT 'mcc', coalesce(mcc, 'NULL') FROM transactions
    UNION ALL SELECT 'merchantCountry', coalesce(merchantCountry, 'NULL') FROM transactions
    UNION ALL SELECT 'merchantZip', coalesce(merchantZip, 'NULL') FROM transactions
)
SELECT c.feature, c.category, CAST(count(*) AS BIGINT) AS row_count
FROM categories AS c
WHERE NOT EXISTS (
    SELECT 1 FROM encoding_dictionary AS d WHERE d.feature = c.feature AND d.category = c.category
)
GROUP BY c.feature, c.category
