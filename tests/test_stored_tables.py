"""Stored outputs: readers are never disturbed, names follow the newest run, empty inputs work, and jobs go on where they ended."""

from __future__ import annotations

import os
import shutil
import tempfile
import time

import pytest
from pyspark.errors import ParseException, PySparkException
from pyspark.sql import functions as F

from churnlens import catalog
from churnlens.operators.versioned import VersionedTable
from churnlens.schemas import RAW_TABLES
from churnlens.session import checkpoint_root, job_folder, table_path
from churnlens.sources.files import input_fingerprint
from churnlens.sources.tables import read_raw

import fixtures
from conftest import data_dir, normalise


@pytest.fixture
def folder(spark):
    """A data folder of its own with the hand-built rows."""
    out = tempfile.mkdtemp(prefix="stored-")
    for name, df in (("customers_raw", fixtures.customers(spark)), ("transactions_raw", fixtures.transactions(spark)),
                     ("customer_updates", fixtures.updates(spark)), ("cancellations", spark.createDataFrame([], RAW_TABLES["cancellations"]))):
        df.write.parquet(table_path(out, name))
    return out


@pytest.mark.parametrize("name", ["clean_customers", "clean_transactions", "quality_issues", "customer_history", "ingest_transactions"])
def test_first_result_stays_readable_after_the_next_run(spark, folder, name):
    first = getattr(catalog, name)(spark, folder)
    second = getattr(catalog, name)(spark, folder)
    assert normalise(first.collect()) == normalise(second.collect()) != []


def test_failed_write_changes_nothing(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"), spark.range(1).schema)
    table.write(spark.range(3))
    with pytest.raises(PySparkException):
        table.write(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("id")))
    assert table.read().count() == 3
    assert table.write(spark.range(4)).count() == table.read().count() == 4


def test_repeated_version_is_replaced(spark):
    table = VersionedTable(spark, tempfile.mkdtemp(prefix="versions-"), spark.range(1).schema)
    for number in (0, 1, 2, 2):
        before = table.read(before=number)
        table.write(spark.range(1 if before is None else before.count() * 2), number)
    assert table.read().count() == 4
    assert len(os.listdir(table.path)) == 2, "storage holds two versions, however many there were"


def test_sql_finds_the_tables_of_the_last_run(spark, folder):
    catalog.churn_report_job(spark, folder)
    assert spark.sql("SELECT count(*) FROM customers").first()[0] == catalog.clean_customers(spark, folder).count()
    assert spark.sql("SELECT count(*) FROM transactions WHERE txn_month = '2022-02'").first()[0] == 2
    shutil.rmtree(table_path(folder, "customers_raw"))
    fixtures.customers(spark).limit(2).write.parquet(table_path(folder, "customers_raw"))
    asked = catalog.sql_on_clean_tables(spark, folder, "WITH c AS (SELECT * FROM customers) SELECT count(*) AS n FROM c;")
    assert asked.collect() == [(2,)] and asked.columns == ["n"]
    assert spark.sql("SELECT count(*) FROM customers").first()[0] == 2
    with pytest.raises(ParseException):
        catalog.sql_on_clean_tables(spark, folder, "DROP VIEW customers")


def test_number_of_files_follows_the_rows(spark):
    stored = catalog.clean_transactions(spark, data_dir("sf0.01"))
    assert len(stored.inputFiles()) < 2 * stored.select("txn_month").distinct().count()


def test_fingerprint_of_many_files(spark):
    many = tempfile.mkdtemp(prefix="many-")
    for i in range(4000):
        with open(f"{many}/part-{i}", "w") as f:
            f.write(str(i))
    start = time.monotonic()
    before = input_fingerprint(spark, [many])
    assert time.monotonic() - start < 20
    assert input_fingerprint(spark, [many]) == before
    with open(f"{many}/part-7", "w") as f:
        f.write("changed")
    assert input_fingerprint(spark, [many]) != before


def test_audits_leave_no_staged_payments(spark, folder):
    staged = f"{checkpoint_root(spark).replace('file:', '')}/churnlens/staged/first_copies"

    def copies() -> list[str]:
        return sorted(os.listdir(staged)) if os.path.isdir(staged) else []

    before = copies()
    assert catalog.cleaning_audit(spark, folder).count() == 4
    assert catalog.cleaning_medians(spark, folder).count() == 2
    assert copies() == before


EMPTY = ["churn_report_job", "churn_report_table", "customers_upsert", "transactions_incremental_load", "stream_first_copy_transactions",
         "stream_monthly_trend", "stream_quality_counts", "stream_hourly_arrivals", "stream_customer_upsert", "churn_risk_scores"]


@pytest.fixture(scope="module")
def empty(spark):
    out = tempfile.mkdtemp(prefix="empty-")
    for name, schema in RAW_TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(table_path(out, name))
    return out


@pytest.mark.parametrize("name", EMPTY)
def test_empty_tables(spark, empty, name):
    result = getattr(catalog, name)(spark, empty)
    assert result.columns == getattr(catalog, name)(spark, data_dir("sf0.001")).columns
    result.collect()


@pytest.mark.parametrize("name", [n for n in EMPTY if n.startswith(("stream", "transactions"))])
def test_registered_jobs_go_on_where_they_ended(spark, name):
    """An empty first delivery, then all rows in two parts, gives what one delivery gives."""
    whole, parts = data_dir("sf0.001"), tempfile.mkdtemp(prefix="parts-")
    for t in ("customers_raw", "transactions_raw", "customer_updates"):
        rows = read_raw(spark, whole, t)
        (rows if t == "customers_raw" else rows.where("false")).coalesce(1).write.parquet(table_path(parts, t))
    getattr(catalog, name)(spark, parts).collect()
    for odd in ("= 0", "!= 0"):
        for t, number in (("transactions_raw", "ingest_seq"), ("customer_updates", "update_id")):
            part = f"{number} < 2000" if odd == "= 0" else f"{number} >= 2000"
            read_raw(spark, whole, t).where(part).coalesce(1).write.mode("append").parquet(table_path(parts, t))
        got = getattr(catalog, name)(spark, parts)
    assert normalise(got.collect()) == normalise(getattr(catalog, name)(spark, whole).collect())


def test_erased_accounts_are_in_no_stored_file(spark, folder):
    full = catalog.clean_customers(spark, folder).count()
    gone = read_raw(spark, folder, "transactions_raw").select("customer_id").where("customer_id is not null").orderBy("customer_id").limit(1)
    gone_id = gone.first().customer_id
    named = gone.unionByName(gone).unionByName(spark.createDataFrame([(None,)], "customer_id string"))
    first, second = (normalise(catalog.erase_former_accounts(spark, folder, named).collect()) for _ in range(2))
    assert first == second and len(first) == 6
    assert all(before[1] == erased[1] + after[1] for _, before, erased, after in first) and sum(r[2][1] for r in first) > 0
    places = [job_folder(spark, f"erased_{name}", folder) for name in RAW_TABLES]
    for place in [*places, job_folder(spark, "clean_customers", folder), job_folder(spark, "clean_transactions", folder)]:
        files = spark.read.option("recursiveFileLookup", "true").parquet(place)
        assert files.where(F.col("customer_id") == gone_id).isEmpty()
    assert spark.sql("SELECT * FROM transactions").where(F.col("customer_id") == gone_id).isEmpty()
    # The raw files are as they were, so a report over them has all accounts again.
    assert catalog.churn_by_plan(spark, folder).agg(F.sum("total_customers")).first()[0] == full
