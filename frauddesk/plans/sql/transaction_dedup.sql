-- One row per distinct event (repeat deliveries are identical copies).
SELECT DISTINCT eventId, transactionTime, accountNumber, merchantId, mcc, merchantCountry, merchantZip,
       posEntryMode, transactionAmount, availableCash
FROM transactions
