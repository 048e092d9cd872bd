"""Declared schemas of the raw and clean tables.

Raw tables are read under these schemas instead of inferring them, so a
delivery with a missing or retyped column is caught before any work runs.
"""

from pyspark.sql import types as T

CUSTOMERS_RAW = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
])

TRANSACTIONS_RAW = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_date", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ingest_seq", T.LongType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
])

CUSTOMER_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
])

CANCELLATIONS = T.StructType([
    T.StructField("cancellation_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("ended_on", T.StringType()),
    T.StructField("reason", T.StringType()),
])

CUSTOMERS_CLEAN = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.DateType()),
    T.StructField("plan", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
    T.StructField("tenure_days", T.IntegerType()),
    T.StructField("age_group", T.StringType()),
])

TRANSACTIONS_CLEAN = T.StructType([
    T.StructField("transaction_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_date", T.DateType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("product_type", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("txn_month", T.StringType()),
    T.StructField("txn_quarter", T.StringType()),
])

# The account profile after corrections are merged in: raw text columns kept
# verbatim, as the corrections carry the same dirt as the raw records.
ACCOUNTS_MERGED = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("signup_date", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("is_churned", T.IntegerType()),
])

RAW_TABLES = {
    "customers_raw": CUSTOMERS_RAW,
    "transactions_raw": TRANSACTIONS_RAW,
    "customer_updates": CUSTOMER_UPDATES,
    "cancellations": CANCELLATIONS,
}
