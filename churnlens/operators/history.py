"""Profile corrections: merging them into accounts and reading their history.

Corrections are last-writer-wins registers, one per correctable field
(plan, city, age, is_churned).  Each register holds a value and its version
``(updated_at, update_id)``; merging keeps, per field, the value with the
highest version.  That merge is commutative, associative and idempotent, so
the result does not depend on how corrections are batched, on arrival order
or on replays, which is what lets the same code serve a one-off batch merge
and a stream that restarts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import expressions as X

CORRECTABLE = ["plan", "city", "age", "is_churned"]
ACCOUNT_COLUMNS = ["customer_id", "age", "gender", "city", "signup_date", "plan", "is_churned"]


def _ver(f: str) -> str:
    return f"_v_{f}"


def account_state(customers_raw: DataFrame) -> DataFrame:
    """Initial register state: raw values with no version (older than any correction)."""
    cols = [F.col("customer_id"), F.col("gender"), F.col("signup_date")]
    for f in CORRECTABLE:
        cols += [F.col(f), F.lit(None).cast("struct<updated_at:timestamp_ntz,update_id:bigint>").alias(_ver(f))]
    return customers_raw.select(*cols)


def distinct_corrections(updates: DataFrame) -> DataFrame:
    """Exact replays share an update_id and are identical; keep one of each."""
    return updates.dropDuplicates(["update_id"])


def latest_corrections(updates: DataFrame) -> DataFrame:
    """Per account, the newest non-null value of each field and its version.
    Accounts whose corrections are all empty still get a row (all null)."""
    aggs = []
    for f in CORRECTABLE:
        aggs.append(F.max(F.when(F.col(f).isNotNull(),
                                 F.struct(F.col("updated_at"), F.col("update_id"), F.col(f).alias("v"))))
                    .alias(f"_m_{f}"))
    latest = updates.groupBy("customer_id").agg(*aggs)
    cols = [F.col("customer_id")]
    for f in CORRECTABLE:
        m = F.col(f"_m_{f}")
        cols += [m["v"].alias(f), F.when(m.isNotNull(), F.struct(m["updated_at"], m["update_id"]))
                 .alias(_ver(f))]
    return latest.select(*cols)


def merge_corrections(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of corrections into register state (full outer join on
    customer_id; accounts only in the batch are inserted)."""
    u = latest_corrections(distinct_corrections(updates))
    s = state.alias("s")
    j = s.join(u.alias("u"), "customer_id", "full_outer")
    cols = [F.col("customer_id"), F.col("s.gender").alias("gender"),
            F.col("s.signup_date").alias("signup_date")]
    for f in CORRECTABLE:
        sv, uv = F.col(f"s.{_ver(f)}"), F.col(f"u.{_ver(f)}")
        newer = uv.isNotNull() & (sv.isNull() | (uv > sv))
        cols += [F.when(newer, F.col(f"u.{f}")).otherwise(F.col(f"s.{f}")).alias(f),
                 F.when(newer, uv).otherwise(sv).alias(_ver(f))]
    return j.select(*cols)


def rebase(accounts: DataFrame, stored: DataFrame) -> DataFrame:
    """Newly delivered accounts with the corrections of a stored state.

    A stored account that is no longer delivered stays if it was corrected."""
    corrected = F.greatest(*(F.col(_ver(f)).isNotNull() for f in CORRECTABLE))
    j = accounts.alias("s").join(stored.where(corrected).alias("u"), "customer_id", "full_outer")
    cols = [F.col("customer_id"), F.col("s.gender").alias("gender"), F.col("s.signup_date").alias("signup_date")]
    for f in CORRECTABLE:
        known = F.col(f"u.{_ver(f)}").isNotNull()
        cols += [F.when(known, F.col(f"u.{f}")).otherwise(F.col(f"s.{f}")).alias(f), F.col(f"u.{_ver(f)}").alias(_ver(f))]
    return j.select(*cols)


def account_view(state: DataFrame) -> DataFrame:
    """The account table as users see it: values without versions."""
    return state.select(*ACCOUNT_COLUMNS)


def customers_upsert(customers_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Each account with its latest known plan, city, age and churn flag."""
    return account_view(merge_corrections(account_state(customers_raw), updates))


def customer_at_date(customers_raw: DataFrame, updates: DataFrame, as_of: str) -> DataFrame:
    """Accounts as they stood at ``as_of``: only corrections made strictly before apply."""
    applying = updates.where(F.col("updated_at") < F.lit(as_of).cast("timestamp_ntz"))
    return customers_upsert(customers_raw, applying)


# ---------------------------------------------------------------- history walks

# The raw value sorts before every correction; its bucket is the earliest one.
_START_BUCKET = "0001-01-01"


def previous_in_sequence(df: DataFrame, key: str, order_by: list[str], value: str,
                         bucket: Column) -> DataFrame:
    """Add ``prev``: the ``value`` of the row just before each row within
    ``key``, in ``order_by`` order.

    A window partitioned by the key alone would put one very active key's
    whole history in one task.  Rows are instead cut into (key, bucket)
    segments, where ``bucket`` is a coarse, order-preserving part of the
    order (a day of the correction time): the previous value is found inside
    a segment, and the first row of a segment takes the last value of the
    key's previous segment, found over one row per segment."""
    order = [F.asc_nulls_first(c) for c in order_by]
    seg = df.withColumn("_bucket", bucket)
    in_seg = Window.partitionBy(key, "_bucket").orderBy(*order)
    seg = (seg.withColumn("prev", F.lag(value).over(in_seg))
              .withColumn("_first", F.row_number().over(in_seg) == 1))
    lasts = seg.groupBy(key, "_bucket").agg(
        F.max(F.struct(*[F.col(c) for c in order_by], F.col(value).alias("_v")))["_v"].alias("_last"))
    across = Window.partitionBy(key).orderBy("_bucket")
    lasts = lasts.select(key, "_bucket", F.lag("_last").over(across).alias("_carry"))
    return (seg.join(lasts, [key, "_bucket"])
               .withColumn("prev", F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("prev")))
               .drop("_bucket", "_first", "_carry"))


def _field_history(customers_raw: DataFrame, updates: DataFrame, field: str) -> DataFrame:
    """Per account, its raw value followed by every correction carrying a
    value for ``field``, each row with the value current before it (``prev``).
    Only correction rows are returned."""
    start = customers_raw.select(
        "customer_id", F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("long").alias("update_id"), F.col(field).alias("value"),
        F.lit(True).alias("_raw"))
    steps = (distinct_corrections(updates).where(F.col(field).isNotNull())
             .select("customer_id", "updated_at", "update_id", F.col(field).alias("value"),
                     F.lit(False).alias("_raw")))
    day = F.coalesce(F.to_date("updated_at"), F.lit(_START_BUCKET).cast("date"))
    walked = previous_in_sequence(start.unionByName(steps), "customer_id",
                                  ["updated_at", "update_id"], "value", day)
    return walked.where(~F.col("_raw")).drop("_raw")


def plan_changes(customers_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Every plan change: customer_id, updated_at, update_id, from_plan and to_plan."""
    h = _field_history(customers_raw, updates, "plan")
    return (h.where(~F.col("value").eqNullSafe(F.col("prev")))
            .select("customer_id", "updated_at", "update_id", F.col("prev").alias("from_plan"), F.col("value").alias("to_plan")))


def plan_transitions(customers_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Count plan changes (from_plan -> to_plan) along each account's history."""
    return (plan_changes(customers_raw, updates).groupBy("from_plan", "to_plan")
            .agg(F.count(F.lit(1)).alias("n_changes"),
                 F.count_distinct("customer_id").alias("accounts"))
            .orderBy(F.asc_nulls_first("from_plan"), "to_plan"))


def monthly_churn_events(customers_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Churn (0 -> 1) and return (1 -> 0) events per month of the correction."""
    h = _field_history(customers_raw, updates, "is_churned")
    ev = (h.withColumn("_churn", (F.col("prev") == 0) & (F.col("value") == 1))
           .withColumn("_return", (F.col("prev") == 1) & (F.col("value") == 0))
           .where(F.col("_churn") | F.col("_return"))
           .withColumn("month", X.month_label("updated_at")))
    return (ev.groupBy("month")
            .agg(F.count_if("_churn").cast("long").alias("churn_events"),
                 F.count_if("_return").cast("long").alias("returns"),
                 F.count_distinct("customer_id").alias("accounts"))
            .orderBy("month"))


def customer_history(customers_raw: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per version of each account, with the period in which it held.

    Corrections of one moment apply together, and a version starts only where
    they change a value.  A delivered account's first version has no start;
    an account known from corrections alone starts with the earliest of them.
    Like ``previous_in_sequence``, each step works on an account's days first
    and then on one row per day, so a busy account never sorts in one task."""
    moments = distinct_corrections(updates).groupBy("customer_id", "updated_at").agg(*(
        F.max(F.when(F.col(f).isNotNull(), F.struct("update_id", F.col(f).alias("v"))))["v"].alias(f) for f in CORRECTABLE))
    start = customers_raw.select("customer_id", F.lit(None).cast("timestamp_ntz").alias("updated_at"), *CORRECTABLE)
    day = F.coalesce(F.to_date("updated_at"), F.lit(_START_BUCKET).cast("date"))
    steps = start.unionByName(moments).withColumn("_day", day)
    in_day = Window.partitionBy("customer_id", "_day").orderBy(F.asc_nulls_first("updated_at"))
    days = Window.partitionBy("customer_id").orderBy("_day")

    # Each field's latest value: of the same day, else of the days before.
    latest = steps.groupBy("customer_id", "_day").agg(*(
        F.max(F.when(F.col(f).isNotNull(), F.struct("updated_at", F.col(f).alias("v"))))["v"].alias(f) for f in CORRECTABLE))
    before = latest.select("customer_id", "_day", *(
        F.last(f, ignorenulls=True).over(days.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_{f}") for f in CORRECTABLE))
    filled = (steps.select("customer_id", "_day", "updated_at", *(F.last(f, ignorenulls=True).over(in_day).alias(f) for f in CORRECTABLE))
              .join(before, ["customer_id", "_day"])
              .select("customer_id", "updated_at", F.struct(*(F.coalesce(f, f"_{f}").alias(f) for f in CORRECTABLE)).alias("now")))
    changes = (previous_in_sequence(filled, "customer_id", ["updated_at"], "now", day)
               .where(~F.col("now").eqNullSafe(F.col("prev"))).withColumn("_day", day))

    # Numbers and ends of versions: within the day, else from the days around it.
    around = (changes.groupBy("customer_id", "_day").agg(F.count(F.lit(1)).alias("n"), F.min("updated_at").alias("first"))
              .select("customer_id", "_day", F.lead("first").over(days).alias("_next"),
                      F.coalesce(F.sum("n").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_earlier")))
    return (changes.withColumn("_row", F.row_number().over(in_day)).withColumn("_lead", F.lead("updated_at").over(in_day))
            .join(around, ["customer_id", "_day"])
            .select("customer_id", (F.col("_earlier") + F.col("_row")).cast("int").alias("version"), F.col("updated_at").alias("valid_from"),
                    F.coalesce("_lead", "_next").alias("valid_to"), *(f"now.{f}" for f in CORRECTABLE)))
