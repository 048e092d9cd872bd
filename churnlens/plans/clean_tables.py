"""The stored clean tables that every report reads.

Cleaning is the expensive part of each report (a shuffle of all payments to keep
first copies, exact quantiles, a median).  It therefore runs once per input: each
data folder has one stored table of clean accounts and one of clean payments
(partitioned by month, so monthly reports prune files).  A table remembers which raw
files and which cleaning version it was made from; when these change, the next
report cleans again and replaces it.

After a run, SQL finds the tables as ``customers`` and ``transactions``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.operators import cleaning, staging
from churnlens.operators.versioned import VersionedTable
from churnlens.schemas import CUSTOMERS_CLEAN, TRANSACTIONS_CLEAN, TRANSACTIONS_RAW
from churnlens.session import job_folder, table_path
from churnlens.sources.files import input_fingerprint
from churnlens.sources.tables import read_raw

# Changes whenever the cleaning recipes change what they output.
CLEANING_VERSION = "6"
# What reports and SQL see of the tables.
COLUMNS = {"customers": CUSTOMERS_CLEAN.names, "transactions": TRANSACTIONS_CLEAN.names}


def customers_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    return VersionedTable(spark, job_folder(spark, "clean_customers", data_dir), CUSTOMERS_CLEAN)


def transactions_table(spark: SparkSession, data_dir: str) -> VersionedTable:
    """Clean payments, stored with the arrival time of the kept copy."""
    columns = T.StructType([*TRANSACTIONS_CLEAN, TRANSACTIONS_RAW["ingested_at"]])
    return VersionedTable(spark, job_folder(spark, "clean_transactions", data_dir), columns, ("txn_month",))


def _clean(spark: SparkSession, data_dir: str, raw: str, table: VersionedTable, name: str,
           recipe: Callable[[DataFrame], DataFrame]) -> DataFrame:
    made_from, start = input_fingerprint(spark, [table_path(data_dir, raw)], CLEANING_VERSION), staging.mark()
    stored = table.write(recipe(read_raw(spark, data_dir, raw)), made_from=made_from)
    staging.release(spark, start)
    table.publish(name, COLUMNS[name])
    return stored.select(*COLUMNS[name])


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the accounts and replaces the stored table."""
    return _clean(spark, data_dir, "customers_raw", customers_table(spark, data_dir), "customers", cleaning.clean_customers)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the payments and replaces the stored table."""
    return _clean(spark, data_dir, "transactions_raw", transactions_table(spark, data_dir), "transactions",
                  lambda raw: cleaning.clean_transactions(raw, keep=("ingested_at",)))


def stored_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clean accounts, cleaned first if the raw files have changed; needs no payments."""
    made_from = input_fingerprint(spark, [table_path(data_dir, "customers_raw")], CLEANING_VERSION)
    stored = customers_table(spark, data_dir).read(made_from=made_from)
    return stored if stored is not None else clean_customers(spark, data_dir)


def stored_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clean payments, cleaned first if the raw files have changed; the table may have no rows."""
    made_from = input_fingerprint(spark, [table_path(data_dir, "transactions_raw")], CLEANING_VERSION)
    stored = transactions_table(spark, data_dir).read(made_from=made_from)
    return stored.select(*COLUMNS["transactions"]) if stored is not None else clean_transactions(spark, data_dir)


def transactions_with_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored clean payments with ``ingested_at``, when their kept copy arrived."""
    stored_transactions(spark, data_dir)
    return transactions_table(spark, data_dir).read()


def clean_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Stored clean accounts and payments."""
    return stored_customers(spark, data_dir), stored_transactions(spark, data_dir)


def publish(spark: SparkSession, data_dir: str) -> None:
    """Makes SQL find the clean tables of this data folder, cleaned first if the raw files have changed."""
    clean_tables(spark, data_dir)
    customers_table(spark, data_dir).publish("customers", COLUMNS["customers"])
    transactions_table(spark, data_dir).publish("transactions", COLUMNS["transactions"])
