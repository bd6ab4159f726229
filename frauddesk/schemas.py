"""Column names and Spark schemas of the tables the library reads and writes."""

from pyspark.sql import types as T

#: The ten delivered transaction columns, in their canonical order.
TRANSACTION_COLUMNS = [
    "eventId",
    "transactionTime",
    "accountNumber",
    "merchantId",
    "mcc",
    "merchantCountry",
    "merchantZip",
    "posEntryMode",
    "transactionAmount",
    "availableCash",
]

#: Spark type of each transaction column; CSV input is cast to these by column name.
TRANSACTION_TYPES = {
    "eventId": T.StringType(),
    "transactionTime": T.TimestampNTZType(),
    "accountNumber": T.StringType(),
    "merchantId": T.StringType(),
    "mcc": T.StringType(),
    "merchantCountry": T.StringType(),
    "merchantZip": T.StringType(),
    "posEntryMode": T.StringType(),
    "transactionAmount": T.DoubleType(),
    "availableCash": T.DoubleType(),
}

TRANSACTION_SCHEMA = T.StructType(
    [T.StructField(c, TRANSACTION_TYPES[c], True) for c in TRANSACTION_COLUMNS]
)

REPORT_COLUMNS = ["reportedTime", "eventId"]
REPORT_TYPES = {"reportedTime": T.TimestampNTZType(), "eventId": T.StringType()}
REPORT_SCHEMA = T.StructType([T.StructField(c, REPORT_TYPES[c], True) for c in REPORT_COLUMNS])

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("eventId", T.StringType(), True),
        T.StructField("modelName", T.StringType(), True),
        T.StructField("score", T.DoubleType(), True),
    ]
)

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("feature", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("encoding", T.DoubleType(), True),
    ]
)

#: Calendar parts added by the extended-transactions table, in order.
CALENDAR_COLUMNS = [
    "txn_year",
    "txn_month",
    "txn_day_of_month",
    "txn_day_of_week",
    "txn_hour",
    "txn_minute",
    "txn_second",
]

#: Columns of the model dataset, in order; the encoded categorical columns come last.
MODEL_DATASET_COLUMNS = [
    "eventId",
    "txn_month",
    "txn_day_of_month",
    "txn_day_of_week",
    "txn_hour",
    "transactionAmount",
    "availableCash",
    "is_fraud_flag",
    "posEntryMode",
]

#: Entry-mode codes the card scheme documents; anything else is flagged by the quality report.
DOCUMENTED_ENTRY_MODES = ["00", "01", "02", "05", "07", "80", "81", "90", "91"]

#: Categorical features that the stored encoding dictionary covers.
STORED_DICTIONARY_FEATURES = ["posEntryMode", "mcc", "merchantCountry", "merchantZip"]

#: Field names of the one-row evaluation summary, in order.
SUMMARY_COLUMNS = [
    "monthly_investigative_capacity",
    "average_fraud_count",
    "average_txn_count",
    "month_list",
    "full_txns_amount",
    "full_fraud",
    "fraud_loss",
    "baseline_fraud_loss",
    "prevented_fraud_loss",
    "baseline_prevented_fraud_loss",
    "relative_prevented_loss",
]

#: Label that stands for a missing category in encodings and profiles.
NULL_CATEGORY = "NULL"
