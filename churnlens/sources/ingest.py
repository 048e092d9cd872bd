"""Ingestion: load delivered records under a declared schema, accept or
reject each row, and keep rejected rows apart in a quarantine table.

Only structural problems reject a row (no key, an unreadable date, an
impossible flag).  Dirty values that cleaning knows how to handle (odd ages,
spellings, missing amounts) are accepted and left to the checks and
cleaning.  One pass stores accepted rows unchanged and rejected rows, with their
reason, in a partition of their own.  Every run replaces both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import expressions as X
from churnlens.operators.versioned import VersionedTable
from churnlens.schemas import CUSTOMERS_RAW, TRANSACTIONS_RAW
from churnlens.sources.tables import read_parquet


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (X.trim_ws(c) == "")


def customer_reason() -> Column:
    """Why an account record is rejected, or null when it is accepted."""
    return (F.when(_blank("customer_id"), "missing_key")
             .when(~X.is_iso_date("signup_date"), "bad_date")
             .when(~F.coalesce(F.col("is_churned").isin(0, 1), F.lit(False)), "bad_flag"))


def transaction_reason() -> Column:
    """Why a payment record is rejected, or null when it is accepted."""
    return (F.when(_blank("transaction_id") | _blank("customer_id"), "missing_key")
             .when(~X.is_iso_date("txn_date"), "bad_date"))


def loaded_table(spark: SparkSession, out_dir: str, schema: T.StructType) -> VersionedTable:
    """The stored records with ``reason`` (null if accepted) and ``accepted``, by which they lie apart."""
    columns = [*schema, T.StructField("reason", T.StringType()), T.StructField("accepted", T.BooleanType())]
    return VersionedTable(spark, out_dir, T.StructType(columns), ("accepted",))


def ingest(spark: SparkSession, path: str, schema: T.StructType, reason: Column,
           out_dir: str, name: str, id_cols: list[str]) -> DataFrame:
    """Read ``path`` under ``schema`` (failing on a missing or mistyped column)
    and store every record in ``out_dir``.  Returns one verdict row per input row
    (id columns, accepted, reason), read back from the store."""
    flagged = read_parquet(spark, path, schema, name).withColumn("reason", reason)
    stored = loaded_table(spark, out_dir, schema).write(flagged.withColumn("accepted", F.col("reason").isNull()))
    return stored.select(*id_cols, "accepted", "reason")


def ingest_customers(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return ingest(spark, path, CUSTOMERS_RAW, customer_reason(), out_dir, "customers_raw",
                  ["customer_id"])


def ingest_transactions(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    return ingest(spark, path, TRANSACTIONS_RAW, transaction_reason(), out_dir, "transactions_raw",
                  ["transaction_id", "ingest_seq"])
