"""Streams, incremental loads and corrections survive stops, replays and
re-batching: the final stored result equals the one-shot batch result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from churnlens.operators import cleaning, history
from churnlens.sources import incremental
from churnlens.sources.tables import read_raw
from churnlens.streaming import jobs as streams

import fixtures
from conftest import data_dir, normalise


def _landing(spark, df, n_files: int, order: str) -> tuple[str, list[str]]:
    """Split a table into arrival-ordered Parquet files in a fresh folder;
    returns the folder and the file-group folders to move in one by one."""
    root = tempfile.mkdtemp(prefix="landing-")
    ranked = df.withColumn("_part", F.ntile(n_files).over(Window.orderBy(order)))
    parts = []
    for i in range(1, n_files + 1):
        p = f"{root}/src/part{i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        parts.append(p)
    return root, parts


def _publish(spark, part: str, landing: str, i: int) -> None:
    spark.read.parquet(part).coalesce(1).write.mode("overwrite").parquet(f"{landing}/batch{i:03d}")


@pytest.fixture(scope="module")
def txn_small(spark):
    # A slice of real payments keeps the stream tests quick; the whole
    # tables are covered by the comparison tests.
    raw = read_raw(spark, data_dir("sf0.001"), "transactions_raw")
    return raw.unionByName(fixtures.transactions(spark))


def test_stream_first_copies_resume_after_stop(spark, txn_small):
    root, parts = _landing(spark, txn_small, 4, "ingest_seq")
    landing, out = f"{root}/landing", f"{root}/out"
    for i, p in enumerate(parts[:2]):
        _publish(spark, p, landing, i)
    streams.stream_first_copy_transactions(spark, f"{landing}/*", out, max_files_per_trigger=1)
    for i, p in enumerate(parts[2:], start=2):
        _publish(spark, p, landing, i)
    got = streams.stream_first_copy_transactions(spark, f"{landing}/*", out, max_files_per_trigger=1)
    want = cleaning.first_copies(txn_small)
    assert got.count() == want.count() == txn_small.select("transaction_id").distinct().count()
    assert normalise(got.collect()) == normalise(want.collect())


def test_replayed_micro_batch_changes_nothing(spark, txn_small):
    out = tempfile.mkdtemp(prefix="replay-")
    handle = streams.first_copy_handler(f"{out}/first_copies")
    a = txn_small.where("ingest_seq % 2 = 0")
    b = txn_small.where("ingest_seq % 2 = 1")
    handle(a, 0)
    handle(b, 1)
    handle(b, 1)  # the same micro-batch delivered again after a failure
    stored = spark.read.parquet(f"{out}/first_copies")
    assert stored.count() == stored.select("transaction_id").distinct().count()


def test_stream_monthly_trend_and_counters_match_batch(spark, txn_small, tmp_path):
    root, parts = _landing(spark, txn_small, 3, "ingest_seq")
    landing = f"{root}/landing"
    for i, p in enumerate(parts):
        _publish(spark, p, landing, i)
    trend = streams.stream_monthly_trend(spark, f"{landing}/*", f"{root}/trend", max_files_per_trigger=1)
    first = cleaning.first_copies(txn_small).withColumn("txn_month", F.substring("txn_date", 1, 7))
    want = (first.groupBy("txn_month")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.count_distinct("customer_id").alias("active_customers")))
    got = {r.txn_month: (r.transactions, r.active_customers) for r in trend.collect()}
    assert got == {r.txn_month: (r.transactions, r.active_customers) for r in want.collect()}

    hourly = streams.stream_hourly_arrivals(spark, f"{landing}/*", f"{root}/hourly", max_files_per_trigger=1)
    late = F.col("ingested_at") > F.to_timestamp_ntz("txn_date") + F.expr("INTERVAL 48 HOURS")
    want_hourly = (txn_small.groupBy(F.date_format("ingested_at", "yyyy-MM-dd HH:00:00").alias("h"))
                   .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
                        F.count_distinct("transaction_id").alias("keys")))
    assert ({r.window_start.strftime("%Y-%m-%d %H:00:00"): (r.rows_received, r.late_rows, r.distinct_keys)
             for r in hourly.collect()}
            == {r.h: (r.n, r.late, r.keys) for r in want_hourly.collect()})

    customers = fixtures.customers(spark)
    counts = streams.stream_quality_counts(spark, f"{landing}/*", customers, f"{root}/counts",
                                           max_files_per_trigger=1).first()
    assert counts.rows_seen == txn_small.count()
    assert counts.surplus_copies == txn_small.count() - txn_small.select("transaction_id").distinct().count()


def test_incremental_load_reload_and_crash(spark, txn_small):
    path = tempfile.mkdtemp(prefix="incr-")
    table = incremental.FirstCopyTable(spark, path)
    batches = incremental.arrival_batches(txn_small, "month")
    assert len(batches) > 2
    assert sum(batch.count() for _, batch in batches) == txn_small.count()
    for last_seq, batch in batches[:2]:
        assert table.load(batch, last_seq)
    assert not table.load(batches[0][1], batches[0][0]), "a committed batch is skipped"
    # A stop after writing a batch's rows but before committing it.
    from churnlens.operators.keyed_store import insert_new_keys
    last_seq, batch = batches[2]
    insert_new_keys(batch, table.rows_path, "last_seq", last_seq, ["transaction_id"], ["ingest_seq"],
                    committed=table.committed())
    # The next run finds payments that arrived meanwhile, also in a period begun before.
    got = incremental.load_incrementally(spark, txn_small.where(F.col("ingest_seq") < batches[4][0] - 5), path)
    assert got.count() < txn_small.select("transaction_id").distinct().count()
    got = incremental.load_incrementally(spark, txn_small, path)
    want = cleaning.first_copies(txn_small)
    assert got.count() == want.count()
    assert normalise(got.collect()) == normalise(want.collect())


def test_corrections_merge_is_order_and_batch_free(spark):
    c, u = fixtures.customers(spark), fixtures.updates(spark)
    once = normalise(history.customers_upsert(c, u).collect())
    state = history.account_state(c)
    for ids in ([7, 6], [1, 2, 5], [4, 3], [1, 2, 3]):  # out of order, with repeats
        state = history.merge_corrections(state, u.where(F.col("update_id").isin(ids)))
    assert normalise(history.account_view(state).collect()) == once
    got = {r.customer_id: r for r in history.customers_upsert(c, u).collect()}
    # update 7 (Enterprise) ties update 1 on updated_at and wins on update_id.
    assert got["C01"].plan == "Enterprise" and got["C01"].city == "Delhi"
    assert got["C02"].is_churned == 1
    assert got["C77"].gender is None and got["C77"].plan == "Free" and got["C77"].age == "33"
    assert len(got) == 15


def test_stream_customer_upsert_equals_batch(spark):
    c, u = fixtures.customers(spark), fixtures.updates(spark)
    root = tempfile.mkdtemp(prefix="upsert-")
    for i, ids in enumerate(([4, 5, 7], [1, 2], [3, 6])):
        u.where(F.col("update_id").isin(ids)).coalesce(1).write.parquet(f"{root}/landing/b{i}")
    got = streams.stream_customer_upsert(spark, c, f"{root}/landing/*", f"{root}/out",
                                         max_files_per_trigger=1)
    assert normalise(got.collect()) == normalise(history.customers_upsert(c, u).collect())
