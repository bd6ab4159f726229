"""frauddesk: transaction-fraud analytics on Apache Spark.

The library ingests card transactions and fraud reports, splits them reproducibly, profiles
them, builds calendar and frequency-encoded features, trains cost-weighted classifiers with
Spark MLlib, and measures how much fraud value a review team with a fixed monthly capacity
prevents compared with reviewing at random.

Every operator is a function from DataFrames to DataFrames; nothing that grows with the data
is collected to the Spark driver.
"""

__version__ = "0.1.0"
