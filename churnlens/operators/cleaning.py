"""Cleaning: safe casts, ordered de-duplication, range and fence filters,
median imputation and derived fields.

Each step is a DataFrame -> DataFrame function; the two recipes
``clean_customers`` and ``clean_transactions`` chain them.  Statistics
(fences, medians) are one-row aggregates broadcast back to the rows.  The
de-duplicated payments feed three passes (quartiles, median, output), so they
are staged once as Parquet in the checkpoint folder: the raw table is
shuffled once and each pass reads only the columns it needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.functions.stats import attach, iqr_fences, median_of
from churnlens.operators.staging import mark, release, stage

# Plausible ages kept by cleaning (inclusive); wider than adult-only on purpose.
CLEAN_AGE_RANGE = (18, 90)
# Fence multiplier of the interquartile range for payment amounts.
FENCE_K = 3.0
# Defaults filled into missing categorical fields.
CUSTOMER_DEFAULTS = {"gender": "Other", "city": "Unknown", "plan": "Free"}
TRANSACTION_DEFAULTS = {"product_type": "Unknown"}
# Payments that one task sorts to find first copies, at some 200 bytes of memory each.
SORTED_ROWS_PER_TASK = 500_000
CLEAN_TRANSACTION_COLUMNS = ["transaction_id", "customer_id", "txn_date", "amount", "product_type",
                             "channel", "txn_month", "txn_quarter"]


# ---------------------------------------------------------------- generic steps

def dedup_keep_first(df: DataFrame, keys: list[str], order_by: list[Column | str], tasks: int | None = None) -> DataFrame:
    """Keep the first row per key in the given order.

    Rows are dealt out by key before they are sorted.  Left to itself, Spark
    also sorts them where they are read, to drop later copies there: a sort of
    whole input splits, which spill once the input is large.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.repartition(*([tasks] if tasks else []), *keys)
              .withColumn("_rn", F.row_number().over(w))
              .where(F.col("_rn") == 1)
              .drop("_rn"))


def filter_range(df: DataFrame, c: str, lo: float, hi: float, keep_missing: bool = True) -> DataFrame:
    """Keep rows whose value is inside [lo, hi] (inclusive), or missing."""
    cond = F.col(c).between(lo, hi)
    if keep_missing:
        cond = cond | F.col(c).isNull()
    return df.where(cond)


def impute_median(df: DataFrame, c: str, exact: bool = True) -> DataFrame:
    """Fill missing values with the median of the present ones."""
    med = median_of(df, c, exact, alias="_median")
    return attach(df, med).withColumn(c, F.coalesce(F.col(c), F.col("_median"))).drop("_median")


def filter_iqr(df: DataFrame, c: str, k: float = FENCE_K, floor: float | None = 0.0,
               exact: bool = True) -> DataFrame:
    """Keep rows whose value lies inside the k*IQR fence of the column, or is
    missing.  With ``floor`` set, the lower bound is that floor instead of
    Q1 - k*IQR (payments use 0: a negative amount is never valid, a small
    positive one always is)."""
    fences = iqr_fences(df, c, k, exact).select("lower", "upper")
    lower = F.lit(floor) if floor is not None else F.col("lower")
    kept = attach(df, fences).where(F.col(c).between(lower, F.col("upper")) | F.col(c).isNull())
    return kept.drop("lower", "upper")


def truncate_int(c: Column | str) -> Column:
    """Truncate toward zero to an integer."""
    return X.col(c).cast("int")


# ---------------------------------------------------------------- customers

def with_parsed_age(raw: DataFrame, out: str = "age_num") -> DataFrame:
    return raw.withColumn(out, X.parse_decimal("age"))


def age_filtered(raw: DataFrame) -> DataFrame:
    """Raw accounts with a readable age inside the cleaning range, or no readable age."""
    lo, hi = CLEAN_AGE_RANGE
    return filter_range(with_parsed_age(raw), "age_num", lo, hi)


def clean_customers(raw: DataFrame, as_of: str = X.TENURE_AS_OF, exact: bool = True) -> DataFrame:
    """Typed, filled accounts with tenure and age band.

    Ages are parsed leniently (white space trimmed, unreadable -> null),
    implausible ages dropped, missing ones filled with the median of the kept
    ages and truncated; missing categories get defaults.  Accounts are not
    de-duplicated: the key is unique on delivery.
    """
    kept = age_filtered(raw)
    kept = impute_median(kept, "age_num", exact)
    age = truncate_int("age_num")
    gender = F.when(F.col("gender").isNull() | (F.col("gender") == "UNKNOWN"),
                    F.lit(CUSTOMER_DEFAULTS["gender"])).otherwise(F.col("gender"))
    signup = X.parse_date("signup_date")
    return kept.select(
        "customer_id",
        age.alias("age"),
        gender.alias("gender"),
        F.coalesce("city", F.lit(CUSTOMER_DEFAULTS["city"])).alias("city"),
        signup.alias("signup_date"),
        F.coalesce("plan", F.lit(CUSTOMER_DEFAULTS["plan"])).alias("plan"),
        F.col("is_churned").cast("int").alias("is_churned"),
        X.tenure_days(signup, as_of).alias("tenure_days"),
        X.bin_labels(age).alias("age_group"),
    )


# ---------------------------------------------------------------- transactions

def first_copies(raw: DataFrame) -> DataFrame:
    """The first-arrived copy (lowest ingest_seq) of each transaction_id,
    all columns verbatim.  Rows sharing an ingest_seq are identical, so the
    choice is determined whatever the file order or partitioning."""
    tasks = max(raw.sparkSession.sparkContext.defaultParallelism, raw.count() // SORTED_ROWS_PER_TASK + 1)
    return dedup_keep_first(raw, ["transaction_id"], ["ingest_seq"], tasks)


def fenced_first_copies(raw: DataFrame, k: float = FENCE_K, exact: bool = True) -> DataFrame:
    """First copies with NaN amounts as null and the cleaning fence attached
    (columns q1, q3, iqr, lower, upper, n) plus a ``fence_drop`` flag for
    rows the fence step removes: a present amount below 0 or above the upper
    fence.  The lower fence is not used by cleaning."""
    first = stage(first_copies(raw).withColumn("amount", X.nan_to_null("amount")), "first_copies")
    fences = iqr_fences(first, "amount", k, exact)
    flagged = attach(first, fences)
    drop = F.col("amount").isNotNull() & ~F.col("amount").between(F.lit(0.0), F.col("upper"))
    return flagged.withColumn("fence_drop", F.coalesce(drop, F.lit(False)))


def clean_transactions(raw: DataFrame, k: float = FENCE_K, exact: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per payment: first copy kept, amounts outside
    [0, Q3 + k*IQR] dropped (a dropped key is lost even if a later copy was
    valid), missing amounts filled with the median of the kept ones, and
    calendar periods derived.  ``keep`` names further raw columns of the kept
    copy to return."""
    kept = fenced_first_copies(raw, k, exact).where(~F.col("fence_drop"))
    kept = kept.select("transaction_id", "customer_id", "txn_date", "amount",
                       "product_type", "channel", *keep)
    kept = impute_median(kept, "amount", exact)
    txn_date = X.parse_date("txn_date")
    return kept.select(
        "transaction_id",
        "customer_id",
        txn_date.alias("txn_date"),
        F.col("amount"),
        F.coalesce("product_type", F.lit(TRANSACTION_DEFAULTS["product_type"])).alias("product_type"),
        "channel",
        X.month_label(txn_date).alias("txn_month"),
        X.quarter_label(txn_date).alias("txn_quarter"),
        *keep,
    )


# ---------------------------------------------------------------- audits

def amount_quartiles(raw: DataFrame, k: float = FENCE_K, exact: bool = True) -> DataFrame:
    """Amount quartiles and fences for the raw rows and for first copies
    (stage, n, q1, q3, iqr, lower, upper); the check uses the first, cleaning
    the second."""
    raw_amounts = raw.select(X.nan_to_null("amount").alias("amount"))
    first = first_copies(raw).select(X.nan_to_null("amount").alias("amount"))
    cols = ["stage", "n", "q1", "q3", "iqr", "lower", "upper"]
    return (iqr_fences(raw_amounts, "amount", k, exact).withColumn("stage", F.lit("raw")).select(cols)
            .unionByName(iqr_fences(first, "amount", k, exact)
                         .withColumn("stage", F.lit("first_copy")).select(cols)))


def cleaning_medians(customers_raw: DataFrame, transactions_raw: DataFrame,
                     k: float = FENCE_K, exact: bool = True) -> DataFrame:
    """The medians cleaning fills with (column_name, n, missing, median)."""
    def row(df: DataFrame, c: str, name: str) -> DataFrame:
        counts = df.agg(F.lit(name).alias("column_name"), F.count(c).alias("n"),
                        F.count_if(F.col(c).isNull()).alias("missing"))
        return counts.crossJoin(median_of(df, c, exact, alias="median"))

    start = mark()
    kept = fenced_first_copies(transactions_raw, k, exact).where(~F.col("fence_drop"))
    return _settled(row(age_filtered(customers_raw), "age_num", "age").unionByName(row(kept, "amount", "amount")), start)


def _settled(few_rows: DataFrame, since: int) -> DataFrame:
    """A result of a few rows as constants, so that the payments staged for it can go."""
    spark = few_rows.sparkSession
    out = spark.createDataFrame(few_rows.collect(), few_rows.schema)
    release(spark, since)
    return out


def cleaning_audit(customers_raw: DataFrame, transactions_raw: DataFrame,
                   k: float = FENCE_K) -> DataFrame:
    """What cleaning removed and kept (metric, n_rows), from per-row keep flags
    in one aggregate per table rather than a count per step."""
    start = mark()
    lo, hi = CLEAN_AGE_RANGE
    cust = with_parsed_age(customers_raw).agg(
        F.count_if(F.col("age_num").between(lo, hi) | F.col("age_num").isNull())
        .alias("clean_customers"))
    raw_rows = transactions_raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    txn = fenced_first_copies(transactions_raw, k).agg(
        F.count(F.lit(1)).alias("first_rows"),
        F.count_if("fence_drop").alias("outliers_removed"))
    row = (raw_rows.crossJoin(txn).crossJoin(cust)
           .select((F.col("raw_rows") - F.col("first_rows")).alias("duplicates_removed"),
                   "outliers_removed", "clean_customers",
                   (F.col("first_rows") - F.col("outliers_removed")).alias("clean_transactions")))
    return _settled(row.unpivot([], ["duplicates_removed", "outliers_removed", "clean_customers",
                                     "clean_transactions"], "metric", "n_rows"), start)
