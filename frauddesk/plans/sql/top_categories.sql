-- The 10 most frequent merchants with their row counts.
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, category ASC NULLS LAST) AS INTEGER) AS rank, category, row_count
FROM (
    SELECT merchantId AS category, CAST(count(*) AS BIGINT) AS row_count FROM transactions GROUP BY 1
)
QUALIFY rank <= 10
