"""Model quality, generator reproducibility, ingestion verdicts, approximate
statistics, distributed ranking, the report job, and query plans."""

from __future__ import annotations

import tempfile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from decimal import ROUND_HALF_UP, Decimal
from pyspark.sql import functions as F

from churnlens import catalog
from churnlens.functions import expressions as X
from churnlens.operators import cleaning
from churnlens.operators.ranking import global_row_number
from churnlens.plans import job, model
from churnlens.schemas import CUSTOMERS_RAW
from churnlens.session import table_path
from churnlens.sources import ingest, synthetic
from churnlens.sources.tables import SchemaMismatch, read_raw

import fixtures
from conftest import data_dir, normalise


def test_churn_model_beats_auc_floor_on_held_out_accounts(spark):
    c, t = catalog.clean_customers(spark, data_dir("sf0.01")), catalog.clean_transactions(spark, data_dir("sf0.01"))
    scores = model.churn_risk_scores(c, t)
    held_out = c.where(model.is_held_out())
    assert scores.count() == held_out.count()
    assert scores.where("churn_probability < 0 OR churn_probability > 1").count() == 0
    assert model.roc_auc(scores, held_out) >= 0.75


def test_synthetic_tables_do_not_depend_on_partitioning(spark):
    a = synthetic.gen_transactions(spark, 3000, 200, seed=5)
    b = synthetic.gen_transactions(spark, 3000, 200, seed=5).repartition(7)
    assert normalise(a.collect()) == normalise(b.collect())
    c = synthetic.gen_customers(spark, 500, seed=5)
    assert c.count() == 500 and c.select("customer_id").distinct().count() == 500
    # The generated dirt reaches the cleaning: copies, bad amounts, bad ages.
    assert a.count() > 3000
    audit = dict((r[0], r[1]) for r in cleaning.cleaning_audit(c, a).collect())
    assert audit["duplicates_removed"] == a.count() - 3000
    assert audit["outliers_removed"] > 0 and audit["clean_customers"] < 500


def test_ingest_verdicts_and_quarantine(spark):
    # Made-up delivery with a blank key, an impossible date and a bad flag.
    rows = [("C1", "30", "M", "X", "2022-01-01", "Free", 0),
            ("  ", "30", "M", "X", "2022-01-01", "Free", 0),
            ("C3", "30", "M", "X", "2022-02-30", "Free", 1),
            ("C4", "forty", None, None, "2022-01-05", None, 2),
            ("C5", "30", "M", "X", "2022/01/05", "Free", 1)]
    src = tempfile.mkdtemp(prefix="ingest-")
    spark.createDataFrame(rows, CUSTOMERS_RAW).write.parquet(f"{src}/customers_raw.parquet")
    out = tempfile.mkdtemp(prefix="ingest-out-")
    verdict = {r.customer_id: (r.accepted, r.reason) for r in
               ingest.ingest_customers(spark, f"{src}/customers_raw.parquet", out).collect()}
    assert verdict == {"C1": (True, None), "  ": (False, "missing_key"), "C3": (False, "bad_date"),
                       "C4": (False, "bad_flag"), "C5": (False, "bad_date")}
    stored = ingest.loaded_table(spark, out, CUSTOMERS_RAW).read()
    assert stored.where("accepted").select(*CUSTOMERS_RAW.names).count() == len(verdict) - 4
    assert stored.where("not accepted and reason is not null").count() == 4


def test_missing_or_mistyped_column_fails(spark):
    src = tempfile.mkdtemp(prefix="bad-")
    fixtures.customers(spark).drop("plan").write.parquet(f"{src}/customers_raw.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, src, "customers_raw")
    src2 = tempfile.mkdtemp(prefix="bad2-")
    fixtures.customers(spark).withColumn("is_churned", F.col("is_churned").cast("string")) \
        .write.parquet(f"{src2}/customers_raw.parquet")
    with pytest.raises(SchemaMismatch):
        read_raw(spark, src2, "customers_raw")


def test_approximate_statistics_stay_in_bounds(spark):
    d = data_dir("sf0.01")
    raw = read_raw(spark, d, "transactions_raw")
    approx = {r.stage: r for r in catalog.approx_amount_quartiles(spark, d).collect()}
    amounts = sorted(r[0] for r in raw.select(X.nan_to_null("amount")).dropna().collect())
    n = len(amounts)
    for p, q in ((0.25, approx["raw"].q1), (0.75, approx["raw"].q3)):
        ranks = [i for i, v in enumerate(amounts) if v == q]
        assert ranks and min(abs(i - p * n) for i in ranks) <= 0.001 * n + 1
    est = {r.txn_month: r.active_customers_est for r in
           catalog.approx_monthly_active_customers(spark, d).collect()}
    first = cleaning.first_copies(raw).withColumn("m", F.substring("txn_date", 1, 7))
    exact = {r.m: r.c for r in first.groupBy("m").agg(F.count_distinct("customer_id").alias("c")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_global_row_number_matches_a_sort(spark, parts):
    df = spark.range(0, 500).select((F.col("id") * 7919 % 101).alias("v"), F.col("id").alias("k"))
    ranked = global_row_number(df, [F.desc("v"), F.asc("k")], num_partitions=parts)
    got = [(r.v, r.k, r.rank) for r in ranked.orderBy("rank").collect()]
    want = sorted(((r.v, r.k) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert [(v, k) for v, k, _ in got] == want
    assert [r for _, _, r in got] == list(range(1, 501))


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**6)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_round_ratio_is_exact_half_away_from_zero(spark, pairs, places):
    df = spark.createDataFrame(pairs, "num long, den long")
    got = [r[0] for r in df.select(X.round_ratio(F.col("num"), F.col("den"), places)).collect()]
    for (num, den), g in zip(pairs, got):
        exact = (Decimal(num) / Decimal(den)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
        assert g == float(exact)


def test_report_job_rerun_replaces_outputs(spark):
    d = data_dir("sf0.001")

    def outputs() -> dict[str, list]:
        stored = {n: job.output(spark, d, n, schema).read() for n, schema in (("quality_issues", job.ISSUES), ("report", job.REPORT), ("summary", job.SUMMARY))}
        return {n: normalise(df.collect()) for n, df in (stored | {t: spark.table(t) for t in ("customers", "transactions")}).items()}

    first, stored = normalise(catalog.churn_report_job(spark, d).collect()), outputs()
    assert normalise(catalog.churn_report_job(spark, d).collect()) == first
    assert outputs() == stored
    report = job.output(spark, d, "report", job.REPORT).read()
    numbers = report.groupBy("section").agg(F.collect_set("row_no").alias("nos")).collect()
    assert len(numbers) == 9
    for r in numbers:
        assert sorted(r.nos) == list(range(1, len(r.nos) + 1)), r.section
    by_city = [r.value for r in report.where("section = 'revenue_by_city' and field = 'city'").orderBy("row_no").collect()]
    assert by_city == [r.city for r in catalog.revenue_by_city(spark, d).collect()]
    summary = {r.metric: r.n_rows for r in job.output(spark, d, "summary", job.SUMMARY).read().collect()}
    assert (summary["duplicates_removed"] + summary["outliers_removed"] + summary["clean_transactions"]
            == read_raw(spark, d, "transactions_raw").count())


PLAN_QUERIES = ["revenue_by_city", "spend_by_churn_status", "monthly_trend", "churn_by_frequency",
                "revenue_concentration", "top_spenders", "customer_spend_profile"]


@pytest.mark.parametrize("name", PLAN_QUERIES)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, name):
    plan = getattr(catalog, name)(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "ReadSchema" not in plan or "ingested_at" not in plan, "unused columns are pruned at the scan"


def test_filters_reach_the_scan(spark):
    raw = read_raw(spark, data_dir("sf0.001"), "transactions_raw")
    plan = raw.where(F.col("channel") == "API").select("amount")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(channel), EqualTo(channel,API)]" in plan
    assert "ReadSchema: struct<amount:double,channel:string>" in plan


def test_previous_in_sequence_matches_a_plain_walk(spark):
    from datetime import datetime, timedelta

    from churnlens.operators.history import previous_in_sequence
    # One very active key (most rows, spread over many days) and a few quiet ones.
    rows = []
    for i in range(400):
        key = "hot" if i % 5 else f"k{i % 3}"
        ts = datetime(2022, 1, 1) + timedelta(hours=7 * i)
        rows.append((key, ts, i, f"v{(i * 37) % 4}"))
    rows.append(("hot", datetime(2022, 1, 1) + timedelta(hours=7 * 8), 10_000, "tie"))
    df = spark.createDataFrame(rows, "key string, ts timestamp_ntz, id long, value string")
    got = {r.id: r.prev for r in previous_in_sequence(
        df, "key", ["ts", "id"], "value", F.date_trunc("day", "ts")).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for prev, cur in zip([None] + seq[:-1], seq):
            want[cur[2]] = prev[3] if prev else None
    assert got == want


@pytest.mark.parametrize("parts", [1, 5])
def test_cleaning_does_not_depend_on_input_partitioning(spark, parts):
    raw_c = read_raw(spark, data_dir("sf0.001"), "customers_raw")
    raw_t = read_raw(spark, data_dir("sf0.001"), "transactions_raw")
    base = normalise(cleaning.clean_transactions(raw_t).collect())
    shuffled = normalise(cleaning.clean_transactions(raw_t.repartition(parts)).collect())
    assert base == shuffled
    assert (normalise(cleaning.clean_customers(raw_c).collect())
            == normalise(cleaning.clean_customers(raw_c.repartition(parts)).collect()))


def test_clean_tables_are_reused_until_the_input_changes(spark):
    import shutil

    from churnlens.plans.clean_tables import clean_tables
    from churnlens.sources.files import input_fingerprint
    from churnlens.session import table_path
    src = data_dir("sf0.001")
    copy = tempfile.mkdtemp(prefix="input-copy-")
    for t in ("customers_raw", "transactions_raw"):
        shutil.copyfile(table_path(src, t), table_path(copy, t))
    paths = [table_path(copy, "customers_raw"), table_path(copy, "transactions_raw")]
    before = input_fingerprint(spark, paths)
    c1, t1 = clean_tables(spark, copy)
    c2, t2 = clean_tables(spark, copy)
    assert sorted(c1.inputFiles()) == sorted(c2.inputFiles())
    assert sorted(t1.inputFiles()) == sorted(t2.inputFiles())
    assert normalise(t1.collect()) == normalise(cleaning.clean_transactions(
        read_raw(spark, copy, "transactions_raw")).collect())
    # Replacing an input file gives a new fingerprint and a fresh clean copy.
    fixtures.transactions(spark).coalesce(1).write.mode("overwrite").parquet(f"{copy}/tmp_txn")
    import glob
    shutil.copyfile(glob.glob(f"{copy}/tmp_txn/*.parquet")[0], table_path(copy, "transactions_raw"))
    assert input_fingerprint(spark, paths) != before
    _, t3 = clean_tables(spark, copy)
    assert t3.count() == 10


def test_filter_iqr_and_coercion_on_edge_rows(spark):
    t = fixtures.transactions(spark).withColumn("amount", X.nan_to_null("amount"))
    kept = {r.transaction_id for r in cleaning.filter_iqr(t, "amount").collect()}
    # Fences over all 12 present values (repeats included): Q1 = 13.75, Q3 = 42.5,
    # upper = 128.75; the floor 0 drops the negative, the upper fence the huge one.
    assert "T08" not in kept and "T09" not in kept and {"T07", "T12", "T10"} <= kept
    two_sided = {r.transaction_id for r in cleaning.filter_iqr(t, "amount", floor=None).collect()}
    assert "T08" in two_sided and "T09" not in two_sided
    ages = spark.createDataFrame([(" 41",), ("34.0",), ("forty",), ("4O",), ("",), (None,), ("NaN",)], "age string")
    assert [r[0] for r in ages.select(X.coerce_numeric("age")).collect()] == [41.0, 34.0, None, None, None, None, None]
    from churnlens.functions.stats import count_where
    assert count_where(t, F.col("amount") < 0).first()[0] == 1


def test_exact_quantiles_equal_percentile(spark):
    from churnlens.functions.selection import exact_quantiles
    raw = read_raw(spark, data_dir("sf0.01"), "transactions_raw").select(X.nan_to_null("amount").alias("a"))
    ties = spark.range(0, 5000).select((F.col("id") % 3 - 1).cast("double").alias("a"))
    probs = [0.0, 0.001, 0.25, 0.5, 0.75, 0.999, 1.0]
    for df in (raw, ties, ties.limit(1)):
        want = df.agg(F.percentile("a", F.array(*[F.lit(p) for p in probs]))).first()[0]
        n, got = exact_quantiles(df, "a", probs)
        assert n == df.where("a IS NOT NULL").count()
        assert got == pytest.approx([float(w) for w in want], abs=0, rel=1e-15)
    assert exact_quantiles(ties.where("a > 5"), "a", [0.5]) == (0, [None])


def test_numbers_in_exponent_form_and_infinite_text(spark):
    numbers = spark.createDataFrame([(12345678.9,), (0.0005,), (float("nan"),)], "x double")
    assert [r[0] for r in numbers.select(X.coerce_numeric("x")).collect()] == [12345678.9, 0.0005, None]
    assert spark.createDataFrame([("9" * 400,)], "x string").select(X.parse_decimal("x")).first()[0] is None


def test_reports_follow_replaced_accounts_and_empty_payments(spark):
    """Account reports need no payments, payment reports none that survive, and merging sees new accounts."""
    import os
    import shutil

    from churnlens import catalog
    from churnlens.session import table_path
    copy = tempfile.mkdtemp(prefix="input-copy-")
    for t in ("customers_raw", "customer_updates"):
        shutil.copyfile(table_path(data_dir("sf0.001"), t), table_path(copy, t))
    assert catalog.churn_by_plan(spark, copy).count() > 0
    first = normalise(catalog.customers_upsert(spark, copy).collect())
    assert normalise(catalog.customers_upsert(spark, copy).collect()) == first
    payments = read_raw(spark, data_dir("sf0.001"), "transactions_raw")
    payments.where("false").write.parquet(table_path(copy, "transactions_raw"))
    assert catalog.clean_transactions(spark, copy).count() == 0
    assert catalog.inactive_customers(spark, copy).count() == catalog.clean_customers(spark, copy).count()
    os.remove(table_path(copy, "customers_raw"))
    renamed = read_raw(spark, data_dir("sf0.001"), "customers_raw").withColumn("customer_id", F.concat(F.lit("N"), "customer_id"))
    renamed.write.parquet(table_path(copy, "customers_raw"))
    found = {r.customer_id for r in catalog.customers_upsert(spark, copy).collect()}
    assert {r.customer_id for r in renamed.collect()} <= found


def test_release_removes_only_what_was_staged_since_the_mark(spark):
    import os

    from churnlens.operators import staging
    keep = staging.stage(spark.range(5), "keep")
    start = staging.mark()
    gone = staging.stage(spark.range(7), "gone")
    gone_dir = os.path.dirname(gone.inputFiles()[0].replace("file:", ""))
    keep_dir = os.path.dirname(keep.inputFiles()[0].replace("file:", ""))
    staging.release(spark, start)
    assert not os.path.exists(gone_dir) and os.path.exists(keep_dir)
    assert keep.count() == 5


def test_repeated_upsert_changes_nothing(spark):
    d = data_dir("sf0.001")
    first = normalise(catalog.customers_upsert(spark, d).collect())
    second = normalise(catalog.customers_upsert(spark, d).collect())
    assert first == second
    raw_ids = {r.customer_id for r in read_raw(spark, d, "customers_raw").collect()}
    upd_ids = {r.customer_id for r in read_raw(spark, d, "customer_updates").collect()}
    assert len(first) == len(raw_ids | upd_ids)


def test_ingest_transactions_reasons(spark):
    from datetime import datetime

    from churnlens.schemas import TRANSACTIONS_RAW
    # Made-up payment records: blank keys, an impossible date, and dirty
    # values that must still be accepted.
    at = datetime(2022, 1, 2, 3)
    rows = [("T1", "C1", "2022-01-01", 10.0, "Addon", "Web", 1, at),
            ("T2", " ", "2022-01-01", 10.0, "Addon", "Web", 2, at),
            (None, "C1", "2022-01-01", 10.0, "Addon", "Web", 3, at),
            ("T4", "C1", "2022-13-01", 10.0, "Addon", "Web", 4, at),
            ("T5", "C1", "2022-01-01", float("nan"), None, "Web", 5, at),
            ("T1", "C1", "2022-01-01", -3.0, "one-time", "Web", 6, at)]
    src = tempfile.mkdtemp(prefix="ingest-t-")
    spark.createDataFrame(rows, TRANSACTIONS_RAW).write.parquet(f"{src}/transactions_raw.parquet")
    got = {r.ingest_seq: (r.accepted, r.reason) for r in ingest.ingest_transactions(
        spark, f"{src}/transactions_raw.parquet", tempfile.mkdtemp(prefix="ingest-t-out-")).collect()}
    assert got == {1: (True, None), 2: (False, "missing_key"), 3: (False, "missing_key"),
                   4: (False, "bad_date"), 5: (True, None), 6: (True, None)}
