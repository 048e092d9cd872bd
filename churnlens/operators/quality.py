"""Data-quality checks on raw tables.

Checks only report; they never change or block cleaning.  Each table is
profiled with fused aggregates (one scan computes every count for that
table) and the findings are unpivoted into long rows.  Nothing is collected
to the driver: results are small DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import expressions as X
from churnlens.functions.stats import attach, distinct_rows, iqr_fences
from churnlens.operators.staging import stage

# Validity bounds of the age check (inclusive); narrower cleaning bounds live in cleaning.
CHECK_AGE_RANGE = (0, 120)
OUTLIER_K = 3.0


def _is_float(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def _null_flag(df: DataFrame, c: str) -> Column:
    """Missing: null, and NaN for floating-point columns."""
    return X.is_missing(c, nan_is_missing=_is_float(df, c))


# ---------------------------------------------------------------- single checks

def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, n_rows) for every column with missing values,
    in table then column order."""
    parts = []
    for t_idx, (name, df) in enumerate(tables.items()):
        aggs = [F.count_if(_null_flag(df, c)).alias(c) for c in df.columns]
        counts = df.agg(*aggs)
        long = counts.select(F.inline(F.array(*[
            F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("column_name"), F.col(c).alias("n_rows"))
            for i, c in enumerate(df.columns)])))
        parts.append(long.select(F.lit(t_idx).alias("_t"), F.lit(name).alias("table_name"),
                                 "_pos", "column_name", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.where("n_rows > 0").orderBy("_t", "_pos")
            .select("table_name", "column_name", F.col("n_rows").cast("long")))


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Surplus rows per key (a key seen three times counts 2); null keys are
    equal to each other."""
    n_rows = df.count()
    return distinct_rows(df.select(*keys), n_rows).agg((F.lit(n_rows) - F.count(F.lit(1))).cast("long").alias("n_rows"))


def iqr_outliers(df: DataFrame, c: str, k: float = OUTLIER_K) -> DataFrame:
    """Quartiles, k*IQR fences and the count strictly outside them, over the
    present (non-null, non-NaN) values."""
    values = df.select(X.nan_to_null(c).alias("v"))
    fences = iqr_fences(values, "v", k)
    flagged = attach(values, fences.select("lower", "upper"))
    count = flagged.agg(F.count_if((F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper")))
                        .cast("long").alias("n_rows"))
    return fences.select("q1", "q3", "lower", "upper").crossJoin(count)


def invalid_range(df: DataFrame, c: str, lo: float = CHECK_AGE_RANGE[0],
                  hi: float = CHECK_AGE_RANGE[1]) -> DataFrame:
    """Values that are missing, unreadable as a number or outside [lo, hi]."""
    v = X.parse_decimal(c)
    return df.agg(F.count_if(v.isNull() | ~v.between(lo, hi)).cast("long").alias("n_rows"))


def negative_values(df: DataFrame, c: str) -> DataFrame:
    """Values below zero; zero is valid, null and NaN are not counted."""
    return df.agg(F.count_if(F.col(c) < 0).cast("long").alias("n_rows"))


# ---------------------------------------------------------------- the fixed issue list

def quality_issues(customers: DataFrame, transactions: DataFrame,
                   customers_name: str = "customers_raw",
                   transactions_name: str = "transactions_raw") -> DataFrame:
    """Non-zero findings in a fixed order: nulls per account column, nulls per
    payment column, duplicate payment keys, amount outliers (3 IQR), invalid
    ages, negative amounts; numbered by ``seq``."""
    lo, hi = CHECK_AGE_RANGE
    age = X.parse_decimal("age")
    cust_specs = [("NULLS", customers_name, c, F.count_if(_null_flag(customers, c)))
                  for c in customers.columns]
    invalid = ("INVALID", customers_name, "age", F.count_if(age.isNull() | ~age.between(lo, hi)))

    amount = X.nan_to_null("amount")
    fences = iqr_fences(transactions.select(amount.alias("v")), "v", OUTLIER_K)
    txn = attach(transactions, fences.select("lower", "upper"))
    v = X.nan_to_null("amount")
    txn_specs = [("NULLS", transactions_name, c, F.count_if(_null_flag(transactions, c)))
                 for c in transactions.columns]
    # Counted apart from the other checks: only this one needs rows of the same key together.
    dup = ("DUPLICATE", transactions_name, "transaction_id", None)
    surplus = duplicate_keys(transactions, ["transaction_id"]).toDF(f"_m{len(cust_specs + txn_specs)}")
    out = ("OUTLIERS", transactions_name, "amount",
           F.count_if((v < F.col("lower")) | (v > F.col("upper"))))
    neg = ("NEGATIVE", transactions_name, "amount", F.count_if(F.col("amount") < 0))

    order = cust_specs + txn_specs + [dup, out, invalid, neg]
    cust_row = customers.agg(*[e.cast("long").alias(f"_m{i}") for i, (_, tbl, _, e) in enumerate(order)
                               if tbl == customers_name])
    txn_row = txn.agg(*[e.cast("long").alias(f"_m{i}") for i, (_, tbl, _, e) in enumerate(order)
                        if tbl == transactions_name and e is not None])
    row = cust_row.crossJoin(txn_row).crossJoin(surplus)
    long = row.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("_pos"), F.lit(check).alias("check_name"),
                 F.lit(tbl).alias("table_name"), F.lit(col).alias("column_name"),
                 F.col(f"_m{i}").alias("n_rows"))
        for i, (check, tbl, col, _) in enumerate(order)])))
    # The candidate list is fixed and small (one row per column and check),
    # so numbering it with an ordered window is a bounded, tiny step.
    return (long.where("n_rows > 0")
            .withColumn("seq", F.row_number().over(Window.orderBy("_pos")).cast("int"))
            .orderBy("seq")
            .select("seq", "check_name", "table_name", "column_name", "n_rows"))


# ---------------------------------------------------------------- schema and profile

# Expected typed schema of the raw tables, as words: number, date, flag, text.
EXPECTED_TYPES = {
    "customers_raw": [("customer_id", "text"), ("age", "number"), ("gender", "text"),
                      ("city", "text"), ("signup_date", "date"), ("plan", "text"),
                      ("is_churned", "flag")],
    "transactions_raw": [("transaction_id", "text"), ("customer_id", "text"), ("txn_date", "date"),
                         ("amount", "number"), ("product_type", "text"), ("channel", "text")],
}


def _fails(df: DataFrame, c: str, expected: str) -> Column:
    col = F.col(c)
    if expected == "number":
        if isinstance(df.schema[c].dataType, T.NumericType):
            ok = ~F.isnan(col.cast("double")) & (F.abs(col.cast("double")) != float("inf"))
        else:
            ok = X.parse_decimal(col).isNotNull()
    elif expected == "date":
        if isinstance(df.schema[c].dataType, T.DateType):
            ok = F.lit(True)
        else:
            ok = X.is_iso_date(col.cast("string"))
    elif expected == "flag":
        ok = col.cast("string").isin("0", "1")
    else:
        ok = F.lit(True)
    return col.isNotNull() & ~F.coalesce(ok, F.lit(False))


def schema_conformance(df: DataFrame, table_name: str,
                       expected: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per expected column: present, and how many non-null values fail
    to take the expected type.  Absent columns give present false, 0 rows."""
    expected = expected or EXPECTED_TYPES[table_name]
    present = [c for c, _ in expected if c in df.columns]
    aggs = [F.count_if(_fails(df, c, t)).cast("long").alias(c) for c, t in expected if c in df.columns]
    counts = df.agg(*aggs) if aggs else df.sparkSession.range(1).select()
    structs = []
    for i, (c, t) in enumerate(expected):
        n = F.col(c) if c in present else F.lit(0).cast("long")
        structs.append(F.struct(F.lit(i).alias("_pos"), F.lit(table_name).alias("table_name"),
                                F.lit(c).alias("column_name"), F.lit(t).alias("expected_type"),
                                F.lit(c in present).alias("present"), n.alias("n_rows")))
    return counts.select(F.inline(F.array(*structs)))


# Columns with about this many distinct values at most are counted together, in the pass that reads them.
FEW_VALUES = 50_000


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per column of each table: rows, missing values (NaN counts as missing)
    and exact distinct present values (text compared exactly).

    A first pass counts rows and missing values and estimates how many values
    are distinct; the estimate only tells how to count them."""
    parts = []
    for t_idx, (name, df) in enumerate(tables.items()):
        present = {c: F.when(~_null_flag(df, c), F.col(c)) for c in df.columns}
        found = df.agg(F.count(F.lit(1)), *(f(x) for x in present.values() for f in (F.count, F.approx_count_distinct))).first()
        n_rows, n_present, about = found[0], dict(zip(df.columns, found[1::2])), dict(zip(df.columns, found[2::2]))

        def line(i: int, c: str, n_distinct: Column) -> Column:
            return F.struct(F.lit(t_idx * 1000 + i).alias("_pos"), F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                            F.lit(n_rows).cast("long").alias("n_rows"), F.lit(n_rows - n_present[c]).cast("long").alias("n_null"),
                            n_distinct.cast("long").alias("n_distinct"))

        few = [(i, c) for i, c in enumerate(df.columns) if about[c] <= FEW_VALUES]
        if few:
            counts = df.agg(*(F.count_distinct(present[c]).alias(c) for _, c in few))
            parts.append(counts.select(F.inline(F.array(*(line(i, c, F.col(c)) for i, c in few)))))
        for i, c in enumerate(df.columns):
            if about[c] > FEW_VALUES:
                values = distinct_rows(df.select(present[c].alias("v")).where("v is not null"), n_present[c])
                parts.append(values.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(line(i, c, F.col("n"))))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("_pos").drop("_pos")


def category_value_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Frequency of every verbatim value (null included) of categorical
    columns; each table is scanned once, unpivoted to (column, value)."""
    parts = []
    for name, (df, cols) in tables.items():
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                          for c in cols])
        parts.append(df.select(F.inline(pairs))
                     .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(name).alias("table_name"), "column_name", "value", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.orderBy("table_name", "column_name", F.desc("n_rows"), "value")


def spelling_corrections(counts: DataFrame) -> DataFrame:
    """Each category value with the commonest spelling of its category.

    ``counts`` comes from ``category_value_counts``.  Values are spellings of
    one category when only case and surrounding white space tell them apart;
    of equally common spellings the first in code point order is preferred."""
    keys = ["table_name", "column_name", "_category"]
    values = counts.where("value is not null").withColumn(
        "_category", F.lower(F.regexp_replace("value", r"(?U)^\s+|\s+$", "")))
    preferred = values.groupBy(*keys).agg(F.min(F.struct(-F.col("n_rows"), F.col("value")))["value"].alias("preferred"))
    return values.join(preferred, keys).select("table_name", "column_name", "value", "preferred", "n_rows")


def load_quality(transactions: DataFrame, days: int = 28, least_days: int = 7, k: float = 3.0) -> DataFrame:
    """Share of bad rows per arrival day and check, with an alert where it lies
    above the quartile fence of the load days among the ``days`` days before.
    There is no fence while these are fewer than ``least_days``."""
    day = F.to_date("ingested_at").alias("load_day")
    rows = transactions.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(X.is_missing("amount", nan_is_missing=True)).alias("missing_amount"),
        F.count_if((F.col("amount") < 0) & ~F.isnan("amount")).alias("negative_amount"),
        F.count_if(F.col("product_type").isNull()).alias("missing_product_type"))
    new = (transactions.groupBy("transaction_id").agg(F.min(F.struct("ingest_seq", day))["load_day"].alias("load_day"))
           .groupBy("load_day").agg(F.count(F.lit(1)).alias("_new")))
    rows = rows.join(new, "load_day", "left").withColumn("repeated_id", F.col("n_rows") - F.coalesce("_new", F.lit(0)))
    checks = F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("bad_rows"))
                       for c in ("missing_amount", "negative_amount", "missing_product_type", "repeated_id")))
    daily = stage(rows.select("load_day", "n_rows", F.inline(checks))
                  .withColumn("bad_pct", F.col("bad_rows") * 100.0 / F.col("n_rows")), "daily_load_quality")
    # Each day joins the later days that look back on it; days are few, however many rows they have.
    seen = (daily.select(F.explode(F.sequence(F.date_add("load_day", 1), F.date_add("load_day", days))).alias("load_day"),
                         "check_name", F.col("bad_pct").alias("_pct"))
            .groupBy("load_day", "check_name")
            .agg(F.count(F.lit(1)).alias("_days"), F.percentile("_pct", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
            .where(F.col("_days") >= least_days)
            .select("load_day", "check_name", (F.col("_q")[1] + k * (F.col("_q")[1] - F.col("_q")[0])).alias("upper_fence")))
    return (daily.join(seen, ["load_day", "check_name"], "left")
            .select("load_day", "check_name", "n_rows", "bad_rows", "bad_pct", "upper_fence",
                    F.coalesce(F.col("bad_pct") > F.col("upper_fence") + 0.000001, F.lit(False)).alias("alert")))


def duplicate_conflicts(transactions: DataFrame) -> DataFrame:
    """Payment keys sent more than once: copies, differing versions, first and
    last arrival, and whether the amount changed between copies.

    Two hash aggregations with map-side combining and no distinct aggregate:
    copies are first collapsed into versions (NaN equals NaN, nulls equal),
    then versions into keys."""
    a = X.nan_to_null("amount")
    versions = (transactions
                .withColumn("_a", a)
                .groupBy("transaction_id", "customer_id", "txn_date", "amount", "product_type", "channel")
                .agg(F.count(F.lit(1)).alias("_copies"),
                     F.min("ingest_seq").alias("_first"), F.max("ingest_seq").alias("_last"),
                     F.first("_a").alias("_a")))
    keys = versions.groupBy("transaction_id").agg(
        F.sum("_copies").alias("n_copies"),
        F.count(F.lit(1)).alias("n_versions"),
        F.min("_first").alias("first_ingest_seq"),
        F.max("_last").alias("last_ingest_seq"),
        F.min("_a").alias("_amin"), F.max("_a").alias("_amax"),
        F.max(F.col("_a").isNull()).alias("_some_missing"),
        F.max(F.col("_a").isNotNull()).alias("_some_present"))
    changed = (F.coalesce(F.col("_amin") != F.col("_amax"), F.lit(False))
               | (F.col("_some_missing") & F.col("_some_present")))
    return (keys.where("n_copies >= 2")
            .select("transaction_id", F.col("n_copies").cast("long"), F.col("n_versions").cast("long"),
                    "first_ingest_seq", "last_ingest_seq", changed.alias("amount_changed")))


# Arrival more than this many hours after the start of the payment day is late.
LATE_AFTER_HOURS = 48


def late_arrival_summary(first_copies: DataFrame) -> DataFrame:
    """Per payment month: first copies, how many arrived late (more than 48
    hours after the start of their payment day) and the largest lag in whole
    days, to size how long late-data handling must wait."""
    day_start = F.to_timestamp_ntz(F.col("txn_date"))
    lag = F.col("ingested_at") - day_start
    late = F.col("ingested_at") > day_start + F.expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")
    return (first_copies
            .withColumn("txn_month", X.month_label(X.parse_date("txn_date")))
            .groupBy("txn_month")
            .agg(F.count(F.lit(1)).alias("first_copies"),
                 F.count_if(late).cast("long").alias("late_rows"),
                 F.max(lag).alias("_max_lag"))
            .select("txn_month", "first_copies", "late_rows",
                    F.extract(F.lit("DAY"), F.col("_max_lag")).cast("int").alias("max_lag_days"))
            .orderBy("txn_month"))
