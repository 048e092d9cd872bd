"""Structured Streaming jobs over arriving payment and correction files.

Every job reads its source with ``readStream`` under the declared schema and
processes micro-batches with ``foreachBatch``.  Exactly-once results come
from two rules:

* progress lives in the stream checkpoint, so a restarted query resumes at
  the first uncommitted micro-batch;
* every write made for micro-batch ``b`` replaces partition ``b`` of its
  dataset (dynamic partition overwrite), and reads of earlier state only
  look at partitions before ``b``.  A micro-batch replayed after a failure
  therefore rewrites the same output instead of adding to it.

State that must survive restarts (first-copy keys, partial aggregates,
versioned account tables) is stored as Parquet under the job's folder, next
to the checkpoint.  Results are exact: nothing is dropped for lateness,
since late payments update their own month however late they arrive.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import expressions as X
from churnlens.operators import history
from churnlens.operators.keyed_store import insert_new_keys, write_batch_partition
from churnlens.operators.versioned import VersionedTable
from churnlens.schemas import CUSTOMER_UPDATES, TRANSACTIONS_RAW
from churnlens.sources.files import read_stored

# Rows whose arrival is more than this many hours after the start of their
# payment day count as late.
LATE_AFTER_HOURS = 48


def stream_source(path: str) -> str:
    """A file stream reads folders; a single Parquet file is addressed by a
    glob that matches exactly that file."""
    if os.path.isdir(path) or not path.endswith(".parquet"):
        return path
    return path[:-1] + "[" + path[-1] + "]"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                      checkpoint: str, available_now: bool = True):
    """Process every available file with ``handler`` and stop; with
    ``available_now=False`` the query keeps running (returned unstopped)."""
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _late(ts: str = "ingested_at", day: str = "txn_date") -> F.Column:
    start = F.to_timestamp_ntz(F.col(day))
    return F.col(ts) > start + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")


def _hour_start(ts: str) -> F.Column:
    """The whole hour containing a timestamp without time zone, kept without
    time zone (no session time zone is involved)."""
    c = F.col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


# ---------------------------------------------------------------- first copies

def first_copy_handler(store: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        insert_new_keys(batch, store, "batch_id", batch_id, ["transaction_id"], ["ingest_seq"])
    return handle


def stream_first_copy_transactions(spark: SparkSession, source: str, out_dir: str,
                                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Emit each transaction_id once, with its first-arrived copy, into
    ``out_dir/first_copies``; returns the stored rows."""
    store = f"{out_dir}/first_copies"
    run_to_completion(read_stream(spark, source, TRANSACTIONS_RAW, max_files_per_trigger),
                      first_copy_handler(store), f"{out_dir}/_checkpoint")
    return read_stored(spark, store, TRANSACTIONS_RAW)


# ---------------------------------------------------------------- monthly trend

def monthly_trend_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    store, sums, pairs, result = (f"{out_dir}/{n}" for n in
                                  ("first_copies", "month_sums", "month_accounts", "monthly_trend"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = insert_new_keys(batch, store, "batch_id", batch_id, ["transaction_id"], ["ingest_seq"])
        new = new.withColumn("txn_month", X.month_label(X.parse_date("txn_date")))
        all_sums = write_batch_partition(
            new.groupBy("txn_month").agg(F.count(F.lit(1)).alias("transactions"),
                                         F.sum(X.thousandths(X.nan_to_null("amount"))).alias("amount_k")),
            sums, "batch_id", batch_id)
        all_pairs = write_batch_partition(new.select("txn_month", "customer_id").distinct(),
                                          pairs, "batch_id", batch_id)
        touched = new.select("txn_month").distinct()
        s = (all_sums.join(touched, "txn_month", "left_semi")
             .groupBy("txn_month").agg(F.sum("transactions").alias("transactions"),
                                       F.sum("amount_k").alias("amount_k")))
        p = (all_pairs.join(touched, "txn_month", "left_semi")
             .groupBy("txn_month").agg(F.count_distinct("customer_id").alias("active_customers")))
        (s.join(p, "txn_month")
          .select("txn_month", F.col("transactions").cast("long"),
                  F.coalesce((F.col("amount_k").cast("decimal(38,0)") / 1000).cast("double"),
                             F.lit(0.0)).alias("amount_total"),
                  "active_customers",
                  F.col("txn_month").alias("month_part"))
          .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
          .partitionBy("month_part").parquet(result))
    return handle


def stream_monthly_trend(spark: SparkSession, source: str, out_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Monthly first-copy counts, amount totals and active accounts, kept
    current in ``out_dir/monthly_trend`` (each month's partition is rewritten
    whenever a batch touches it, late payments included)."""
    run_to_completion(read_stream(spark, source, TRANSACTIONS_RAW, max_files_per_trigger),
                      monthly_trend_handler(out_dir), f"{out_dir}/_checkpoint")
    schema = "txn_month string, transactions bigint, amount_total double, active_customers bigint"
    return read_stored(spark, f"{out_dir}/monthly_trend", schema).orderBy("txn_month")


# ---------------------------------------------------------------- quality counters

def quality_counts_handler(out_dir: str, customer_ids: DataFrame) -> Callable[[DataFrame, int], None]:
    keys, partials = f"{out_dir}/keys", f"{out_dir}/counters"

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_keys = insert_new_keys(batch.select("transaction_id", "ingest_seq"), keys, "batch_id",
                                   batch_id, ["transaction_id"], ["ingest_seq"])
        # Counted per account first, so a very active account joins as one row.
        per_account = batch.groupBy("customer_id").agg(
            F.count(F.lit(1)).alias("rows_seen"),
            F.count_if(X.is_missing("amount", nan_is_missing=True)).alias("missing_amounts"),
            F.count_if(F.col("amount") < 0).alias("negative_amounts"),
            F.count_if(F.col("product_type").isNull()).alias("missing_product_types"))
        counts = [c for c in per_account.columns if c != "customer_id"]
        flagged = per_account.join(customer_ids.withColumn("_known", F.lit(True)), "customer_id", "left")
        counters = flagged.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts),
                               F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("rows_seen"))), F.lit(0)).alias("orphan_rows"))
        counters = counters.crossJoin(new_keys.agg(F.count(F.lit(1)).alias("new_keys")))
        write_batch_partition(counters, partials, "batch_id", batch_id)
    return handle


def stream_quality_counts(spark: SparkSession, source: str, customers_raw: DataFrame, out_dir: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Running data-quality counters over the payment stream; customers_raw is
    a fixed lookup for orphan detection (joined per micro-batch)."""
    ids = customers_raw.select("customer_id").distinct()
    run_to_completion(read_stream(spark, source, TRANSACTIONS_RAW, max_files_per_trigger),
                      quality_counts_handler(out_dir, ids), f"{out_dir}/_checkpoint")
    cols = ["rows_seen", "missing_amounts", "negative_amounts", "missing_product_types",
            "orphan_rows", "new_keys"]
    stored = read_stored(spark, f"{out_dir}/counters", ", ".join(f"{c} bigint" for c in cols))
    s = stored.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols])
    return s.select("rows_seen", (F.col("rows_seen") - F.col("new_keys")).alias("surplus_copies"),
                    "missing_amounts", "negative_amounts", "missing_product_types", "orphan_rows")


# ---------------------------------------------------------------- hourly arrivals

def hourly_arrivals_handler(out_dir: str) -> Callable[[DataFrame, int], None]:
    partials, result = f"{out_dir}/hour_keys", f"{out_dir}/hourly_arrivals"

    def handle(batch: DataFrame, batch_id: int) -> None:
        per_key = (batch.withColumn("window_start", _hour_start("ingested_at"))
                   .groupBy("window_start", "transaction_id")
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(_late()).alias("late")))
        month = F.date_format("window_start", "yyyy-MM")
        stored = write_batch_partition(per_key, partials, "batch_id", batch_id).withColumn("_month", month)
        months = stored.where(F.col("batch_id") == batch_id).select("_month").distinct()
        hours = (stored
                 .join(months, "_month", "left_semi")
                 .groupBy("_month", "window_start")
                 .agg(F.sum("n").cast("long").alias("rows_received"),
                      F.sum("late").cast("long").alias("late_rows"),
                      F.count_distinct("transaction_id").alias("distinct_keys")))
        (hours.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("_month").parquet(result))
    return handle


def stream_hourly_arrivals(spark: SparkSession, source: str, out_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows received, late rows and distinct keys per hour of arrival."""
    run_to_completion(read_stream(spark, source, TRANSACTIONS_RAW, max_files_per_trigger),
                      hourly_arrivals_handler(out_dir), f"{out_dir}/_checkpoint")
    schema = "window_start timestamp_ntz, rows_received bigint, late_rows bigint, distinct_keys bigint"
    return read_stored(spark, f"{out_dir}/hourly_arrivals", schema).orderBy("window_start")


# ---------------------------------------------------------------- account corrections

def upsert_handler(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        # The raw accounts are version 0.
        base = table.read(before=batch_id + 1)
        table.write(history.merge_corrections(base, batch), batch_id + 1)
    return handle


def stream_customer_upsert(spark: SparkSession, customers_raw: DataFrame, source: str,
                           out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply corrections to the stored account table as they stream in.

    The table is stored in versions, one per micro-batch; a batch reads the
    newest version before its own and writes its own, so a replayed batch
    recomputes the same version.
    Per-field versions (updated_at, update_id) make the merge order-free:
    a correction older than the stored value never overwrites it."""
    state = history.account_state(customers_raw)
    table = VersionedTable(spark, f"{out_dir}/accounts", state.schema)
    if table.newest() is None:
        table.write(state)
    run_to_completion(read_stream(spark, source, CUSTOMER_UPDATES, max_files_per_trigger),
                      upsert_handler(table), f"{out_dir}/_checkpoint")
    return history.account_view(table.read())
