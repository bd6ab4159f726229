-- The four categorical columns encoded with the stored dictionary; rows with an unknown value held back.
SELECT t.eventId,
       d_posEntryMode.encoding AS posEntryMode,
       d_mcc.encoding AS mcc,
       d_merchantCountry.encoding AS merchantCountry,
       d_merchantZip.encoding AS merchantZip
FROM transactions AS t
LEFT JOIN (SELECT DISTINCT category, encoding FROM encoding_dictionary WHERE feature = 'posEntryMode') AS d_posEntryMode
    ON d_posEntryMode.category = coalesce(t.posEntryMode, 'NULL')
LEFT JOIN (SELECT DISTINCT category, encoding FROM encoding_dictionary WHERE feature = 'mcc') AS d_mcc
    ON d_mcc.category = coalesce(t.mcc, 'NULL')
LEFT JOIN (SELECT DISTINCT category, encoding FROM encoding_dictionary WHERE feature = 'merchantCountry') AS d_merchantCountry
    ON d_merchantCountry.category = coalesce(t.merchantCountry, 'NULL')
LEFT JOIN (SELECT DISTINCT category, encoding FROM encoding_dictionary WHERE feature = 'merchantZip') AS d_merchantZip
    ON d_merchantZip.category = coalesce(t.merchantZip, 'NULL')
WHERE d_posEntryMode.encoding IS NOT NULL AND d_mcc.encoding IS NOT NULL
  AND d_merchantCountry.encoding IS NOT NULL AND d_merchantZip.encoding IS NOT NULL
