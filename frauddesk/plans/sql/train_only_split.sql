-- With a fraction of -0.5 or less every delivered row is a training row.
SELECT eventId, transactionTime, accountNumber, merchantId, mcc, merchantCountry, merchantZip,
       posEntryMode, transactionAmount, availableCash
FROM transactions
