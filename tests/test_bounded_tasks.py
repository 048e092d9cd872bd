"""Steps over all payments keep little in the memory of a task, however much input it reads."""

from __future__ import annotations

from datetime import date, datetime

import pyarrow as pa
from pyspark import TaskContext

import fixtures
from churnlens.operators import cleaning, quality, versioned
from churnlens.plans import analytics, forecast


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def where_read(df) -> str:
    """The steps that run before the first shuffle."""
    return plan_of(df).split("Exchange ")[-1]


def test_first_copies_are_sorted_after_the_shuffle_only(spark):
    steps = where_read(cleaning.first_copies(fixtures.transactions(spark)))
    assert "Sort" not in steps and "WindowGroupLimit" not in steps


def test_repeated_keys_are_compared_after_the_shuffle_only(spark):
    surplus = quality.duplicate_keys(fixtures.transactions(spark), ["transaction_id"])
    assert "HashAggregate" not in where_read(surplus)
    assert surplus.first().n_rows == 3


def test_column_profile_counts_many_values_column_by_column(spark, monkeypatch):
    tables = {"transactions_raw": fixtures.transactions(spark)}
    together = quality.column_profile(tables).collect()
    monkeypatch.setattr(quality, "FEW_VALUES", 5)
    apart = quality.column_profile(tables)
    assert plan_of(apart).count("REPARTITION_BY_NUM") >= 4
    assert apart.collect() == together
    assert {r.column_name: (r.n_null, r.n_distinct) for r in together}["amount"] == (3, 11)


def test_payments_meet_accounts_without_being_sorted(spark):
    clean = cleaning.clean_customers(fixtures.customers(spark)), cleaning.clean_transactions(fixtures.transactions(spark))
    steps = plan_of(analytics.customer_transactions(*clean))
    assert "ShuffledHashJoin" in steps and "SortMergeJoin" not in steps


def test_a_payment_takes_two_rows_of_the_training_set(spark):
    """Payments made up for the test: one in time, one that arrives when no snapshot looks back on it any more."""
    account = ("A", date(2022, 1, 1), "Pro", 0)
    customers = spark.createDataFrame([account, account], "customer_id string, signup_date date, plan string, is_churned int")
    paid = spark.createDataFrame([("A", date(2022, 5, 1), 10.0, datetime(2022, 5, 1, 9)), ("A", date(2022, 5, 2), 5.0, datetime(2022, 12, 5, 9))],
                                 "customer_id string, txn_date date, amount double, ingested_at timestamp_ntz")
    none = spark.createDataFrame([], "customer_id string, ended_on string")
    examples = forecast.training_set(customers, paid, fixtures.updates(spark), none)
    assert not any("txn_date" in line and "lambdafunction" in line for line in plan_of(examples).splitlines())
    got = [(str(r.snapshot)[:7], r.payments_90d, r.spend_90d, r.days_since_payment) for r in examples.orderBy("snapshot").collect()]
    assert len(got) == 2 * len(forecast.SNAPSHOTS) and got[::2] == got[1::2], "an account delivered twice has each row twice"
    assert got[2:10:2] == [("2022-05", 0, 0.0, None), ("2022-06", 1, 10.0, 31), ("2022-07", 1, 10.0, 61), ("2022-08", 0, 0.0, 92)]
    assert got[18] == ("2023-01", 0, 0.0, 244)


def test_more_payments_are_sorted_by_more_tasks(spark, monkeypatch):
    raw = fixtures.transactions(spark)
    expected = sorted(r.ingest_seq for r in cleaning.first_copies(raw).collect())
    monkeypatch.setattr(cleaning, "SORTED_ROWS_PER_TASK", 1)
    first = cleaning.first_copies(raw)
    assert first.rdd.getNumPartitions() == max(spark.sparkContext.defaultParallelism, raw.count() + 1)
    assert sorted(r.ingest_seq for r in first.collect()) == expected


def test_a_partitioned_table_is_written_without_a_sort(spark, tmp_path, monkeypatch):
    """A task has several files open, and only the rows of yet further partitions are sorted."""
    def files(batches):
        for batch in batches:
            n = TaskContext.get().getLocalProperty("spark.sql.maxConcurrentOutputFileWriters")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([n] * batch.num_rows, pa.string())], ["id", "part", "files"])

    monkeypatch.setattr(versioned, "OPEN_FILES", "2")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(100).selectExpr("id", "id % 7 as part").mapInArrow(files, "id long, part long, files string")
    stored = versioned.VersionedTable(spark, str(tmp_path / "table"), rows.schema, ("part",)).write(rows)
    assert sorted(map(tuple, stored.collect())) == [(i, i % 7, "2") for i in range(100)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before
