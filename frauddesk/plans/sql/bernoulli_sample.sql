-- Events kept when their salted hash falls below 5% of the 60-bit hash range (salt 'sample').
SELECT eventId, transactionTime, accountNumber, merchantId, mcc, merchantCountry, merchantZip,
       posEntryMode, transactionAmount, availableCash
FROM transactions
WHERE ('0x' || substr(md5(eventId || 'sample'), 1, 15))::BIGINT < 57646075230342352
