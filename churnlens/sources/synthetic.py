"""Seeded synthetic dirty account and payment tables, at any size.

Rows come from ``spark.range`` and every random draw is a hash of
(seed, purpose, row id), so a table is identical however it is partitioned
and on whichever executor a row is made; ``F.rand`` would change with the
partitioning.  Defects are injected on purpose, as the cleaning and checks
are meant to meet them: unreadable and implausible ages, stray spellings,
missing fields, negative, zero and huge amounts, NaN, and payment copies
re-sent later, some with a different amount.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.operators.ranking import global_row_number

_UNIT = float(1 << 53)

# Category values and their weights (weights are relative).
GENDERS = [("M", 5), ("F", 5), ("UNKNOWN", 1), (None, 1), ("m", 0.05), (" F", 0.05), ("Female", 0.05)]
CITIES = [("Arvenport", 6), ("Belmora", 3), ("Corrandale", 3), ("Dunmere", 2), ("Eskvale", 2),
          ("Fárholt", 2), ("Glenvarra", 1), ("Hollinsby", 1), ("Kærsund", 1), (None, 2),
          ("arvenport ", 0.05)]
PLANS = [("Free", 4), ("Basic", 2), ("Pro", 2), ("Enterprise", 1), (None, 1)]
PRODUCTS = [("Subscription", 4), ("One-time", 3), ("Addon", 3), ("Refund", 1), (None, 1),
            ("one-time", 0.05)]
CHANNELS = [("Web", 4), ("Mobile", 3), ("API", 1), ("Offline", 2)]
BAD_AGES = ["-3", "0", "17", "95", "250", "n/a", "forty", "4O", "", None]
BAD_AMOUNTS = [-50.0, 0.0, 9999999.99, 250000.0]


def draw(seed: int, purpose: str, row_id: Column) -> Column:
    """Uniform number in [0, 1) fixed by (seed, purpose, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), row_id)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_UNIT)


def draw_int(seed: int, purpose: str, row_id: Column, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.floor(draw(seed, purpose, row_id) * (hi - lo + 1)) + lo).cast("long")


def pick(u: Column, choices: list[tuple[object, float]]) -> Column:
    """Weighted choice from a uniform draw."""
    total = float(sum(w for _, w in choices))
    out, acc = None, 0.0
    for value, w in choices:
        acc += w / total
        v = F.lit(value)
        out = F.when(u < acc, v) if out is None else out.when(u < acc, v)
    return out.otherwise(F.lit(choices[-1][0]))


def inject_defects(df: DataFrame, col: str, rate: float, values: list, key: str, seed: int,
                   purpose: str | None = None) -> DataFrame:
    """Replace ``col`` by one of ``values`` (picked per row) in a share
    ``rate`` of rows chosen by a hash of (seed, purpose, key); applying it
    twice with different purposes lets a later rule override an earlier one."""
    purpose = purpose or f"defect:{col}"
    k = F.col(key)
    bad = F.element_at(F.array(*[F.lit(v) for v in values]),
                       draw_int(seed, purpose + ":pick", k, 1, len(values)).cast("int"))
    return df.withColumn(col, F.when(draw(seed, purpose, k) < rate, bad.cast(df.schema[col].dataType))
                         .otherwise(F.col(col)))


def inject_duplicates(df: DataFrame, rate: float, key: str, seed: int,
                      every_copy: dict | None = None, changes: dict | None = None,
                      changed_rate: float = 0.0) -> DataFrame:
    """Append copies of a share ``rate`` of rows (chosen by a hash of the row
    key).  Every copy gets the column values in ``every_copy`` (for example
    a later arrival time); a share ``changed_rate`` of the copies also get
    ``changes``, as conflicting re-sends (column name -> Column)."""
    k = F.col(key)
    copies = df.where(draw(seed, "resend", k) < rate)
    for col, new_value in (every_copy or {}).items():
        copies = copies.withColumn(col, new_value)
    for col, new_value in (changes or {}).items():
        copies = copies.withColumn(col, F.when(draw(seed, "resend_changed", k) < changed_rate, new_value)
                                   .otherwise(F.col(col)))
    return df.unionByName(copies)


def gen_customers(spark: SparkSession, n: int, seed: int = 42, bad_age_rate: float = 0.04,
                  text_age_rate: float = 0.03) -> DataFrame:
    """Synthetic raw accounts (schema of customers_raw)."""
    i = F.col("i")
    base = spark.range(1, n + 1).withColumnRenamed("id", "i").select(
        i,
        X.format_id("C", i, 10).alias("customer_id"),
        draw_int(seed, "age", i, 18, 80).cast("string").alias("age"),
        pick(draw(seed, "gender", i), GENDERS).alias("gender"),
        pick(draw(seed, "city", i), CITIES).alias("city"),
        X.add_days("2021-01-01", draw_int(seed, "signup", i, 0, 1094)).cast("string").alias("signup_date"),
        pick(draw(seed, "plan", i), PLANS).alias("plan"))
    base = inject_defects(base, "age", bad_age_rate, BAD_AGES, "i", seed)
    # Ages typed with stray white space; applied after the bad values, so it wins.
    base = base.withColumn("age", F.when(draw(seed, "age_text", i) < text_age_rate,
                                         F.concat(F.lit(" "), F.col("age"))).otherwise(F.col("age")))
    churn_p = F.when(F.col("plan") == "Free", 0.35).otherwise(0.2)
    return (base.withColumn("is_churned", (draw(seed, "churn", i) < churn_p).cast("int"))
                .select("customer_id", "age", "gender", "city", "signup_date", "plan", "is_churned"))


def gen_transactions(spark: SparkSession, n: int, n_customers: int, seed: int = 42,
                     bad_amount_rate: float = 0.01, null_amount_rate: float = 0.03,
                     resend_rate: float = 0.014, changed_resend_rate: float = 0.25) -> DataFrame:
    """Synthetic raw payments (schema of transactions_raw), with re-sent
    copies arriving later, some with a different amount."""
    i = F.col("i")
    txn_date = X.add_days("2022-01-01", draw_int(seed, "day", i, 0, 729))
    arrival = (F.to_timestamp_ntz(txn_date.cast("string"))
               + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0),
                                    draw_int(seed, "lag", i, 0, 36 * 3600).cast("decimal(18,6)")))
    base = spark.range(1, n + 1).withColumnRenamed("id", "i").select(
        i,
        X.format_id("TXN", i, 13).alias("transaction_id"),
        X.format_id("C", draw_int(seed, "customer", i, 1, n_customers), 10).alias("customer_id"),
        txn_date.cast("string").alias("txn_date"),
        (draw_int(seed, "amount", i, 1000, 500000) / 100.0).alias("amount"),
        pick(draw(seed, "product", i), PRODUCTS).alias("product_type"),
        pick(draw(seed, "channel", i), CHANNELS).alias("channel"),
        arrival.alias("ingested_at"))
    base = inject_defects(base, "amount", bad_amount_rate, BAD_AMOUNTS, "i", seed)
    # Missing amounts are injected after the bad values, so they win.
    base = inject_defects(base, "amount", null_amount_rate, [None], "i", seed, purpose="missing:amount")
    resend_at = F.col("ingested_at") + F.make_dt_interval(draw_int(seed, "resend_days", i, 1, 30).cast("int"))
    rows = inject_duplicates(base, resend_rate, "i", seed, every_copy={"ingested_at": resend_at},
                             changes={"amount": F.col("amount") + 1.0}, changed_rate=changed_resend_rate)
    # Arrival order follows arrival time; the row id breaks ties.  Numbered by
    # a distributed sort, not a single-partition window.
    ranked = global_row_number(rows, [F.asc("ingested_at"), F.asc("i")], out="ingest_seq")
    return ranked.select("transaction_id", "customer_id", "txn_date", "amount", "product_type",
                         "channel", "ingest_seq", "ingested_at")


def synthetic_tables(spark: SparkSession, n_customers: int, n_transactions: int,
                     seed: int = 42) -> tuple[DataFrame, DataFrame]:
    return (gen_customers(spark, n_customers, seed),
            gen_transactions(spark, n_transactions, n_customers, seed))
