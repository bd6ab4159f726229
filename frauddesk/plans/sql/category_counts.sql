-- Rows per posEntryMode value, NULL shown as 'NULL'.
SELECT coalesce(posEntryMode, 'NULL') AS category, CAST(count(*) AS BIGINT) AS row_count
FROM transactions
GROUP BY 1
