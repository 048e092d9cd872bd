"""How revenue moves from month to month, and how accounts leave and come back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.functions.stats import attach
from churnlens.plans.analytics import per_account

# Days after a cancellation in which a payment counts as a return.
RETURN_DAYS = 90
# Cancellations with payment records for all these days.
ENDED_BETWEEN = ("2022-01-01", "2023-10-02")


def _month(c: Column | str) -> Column:
    """Calendar months since year 0, so that neighbours differ by one."""
    return F.year(c) * 12 + F.month(c) - 1


def _label(c: str) -> Column:
    return F.format_string("%04d-%02d", F.floor(F.col(c) / 12), F.pmod(F.col(c), F.lit(12)) + 1)


def _money(thousandths: Column) -> Column:
    return (thousandths.cast("decimal(38,0)") / 1000).cast("double")


def revenue_movements(transactions: DataFrame) -> DataFrame:
    """Each month's revenue explained by the accounts that came, went and changed.

    Payments are summed per account and month first; from then on an account has
    at most one row per month, in whole cents, so that the months add up exactly."""
    spend = (transactions.groupBy("customer_id", _month("txn_date").alias("month")).agg(F.sum(X.thousandths("amount")).alias("k"))
             .withColumn("cents", X.round_ratio(F.col("k"), F.lit(10), 0).cast("long")))
    months = Window.partitionBy("customer_id").orderBy("month")
    change = F.col("cents") - F.col("last_cents")
    goes_on, none = F.col("last_month") == F.col("month") - 1, F.lit(0).cast("long")

    def when(condition: Column, value: Column) -> Column:
        return F.when(condition, value).otherwise(none)

    this = {"opening": none, "new_revenue": when(F.col("last_month").isNull(), F.col("cents")), "returned_revenue": when(~goes_on, F.col("cents")),
            "expansion": when(goes_on & (change > 0), change), "contraction": when(goes_on & (change < 0), -change), "lost_revenue": none,
            "closing": F.col("cents")}
    following = dict.fromkeys(this, none) | {"opening": F.col("cents"), "lost_revenue": when(
        F.coalesce(F.col("next_month") != F.col("month") + 1, F.lit(True)), F.col("cents"))}
    parts = F.array(*(F.struct(m.alias("month"), *(x.alias(c) for c, x in part.items())) for m, part in (
        (F.col("month"), this), (F.col("month") + 1, following))))
    moved = (spend.withColumn("last_month", F.lag("month").over(months)).withColumn("last_cents", F.lag("cents").over(months))
             .withColumn("next_month", F.lead("month").over(months)).select(F.inline(parts))
             .groupBy("month").agg(*(F.sum(c).alias(c) for c in this)))
    span = transactions.agg(F.min(_month("txn_date")).alias("first"), F.max(_month("txn_date")).alias("last")).where("first is not null")
    every = span.select(F.explode(F.sequence("first", "last")).alias("month"))
    return (every.join(moved, "month", "left").orderBy("month")
            .select(_label("month").alias("txn_month"), *((F.coalesce(c, none) / 100).alias(c) for c in this)))


def revenue_restatements(transactions: DataFrame) -> DataFrame:
    """Each month's revenue as it was known at the end of that month and of every later one.

    ``transactions`` has ``ingested_at`` beside the clean columns.  After the first
    aggregate there is one row per month of payment and month of arrival."""
    paid = _month("txn_date")
    known = transactions.groupBy(paid.alias("paid"), F.greatest(paid, _month("ingested_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(X.thousandths("amount")).alias("k"))
    totals = known.groupBy("paid").agg(F.sum("k").alias("total"))
    reports = attach(totals, known.agg(F.max("month").alias("last"))).select(
        "paid", "total", F.explode(F.sequence("paid", "last")).alias("month"))
    so_far = Window.partitionBy("paid").orderBy("month")
    revenue = F.coalesce(F.sum("k").over(so_far), F.lit(0))
    return (reports.join(known, ["paid", "month"], "left")
            .select(_label("paid").alias("txn_month"), _label("month").alias("report_month"),
                    F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("transactions"), _money(revenue).alias("revenue"),
                    F.when(F.col("total") != 0, revenue * F.lit(100.0) / F.col("total")).alias("revenue_pct")))


def win_back_by_reason(cancellations: DataFrame, transactions: DataFrame, spellings: DataFrame) -> DataFrame:
    """Per reason for leaving, how many accounts paid again within 90 days, how soon and how much.

    ``spellings`` gives the preferred spelling of each reason.  Payments meet
    cancellations as one row per account and day."""
    ended = X.parse_date("ended_on")
    days = cancellations.select("customer_id", ended.alias("day")).distinct()
    until = days.withColumn("next_end", F.lead("day").over(Window.partitionBy("customer_id").orderBy("day")))
    preferred = spellings.where("table_name = 'cancellations' and column_name = 'reason'").select(F.col("value").alias("reason"), "preferred")
    left = (cancellations.withColumn("day", ended).where(F.col("day").between(*(F.lit(x).cast("date") for x in ENDED_BETWEEN)))
            .join(preferred, "reason", "left").join(until, ["customer_id", "day"])
            .select("cancellation_id", "customer_id", F.col("preferred").alias("reason"), "day",
                    F.least(F.date_add("day", RETURN_DAYS), "next_end").alias("last_day")))
    paid = per_account(transactions, "txn_date").select("customer_id", "txn_date", "amount_k")
    back = (left.join(paid, "customer_id").where("txn_date > day and txn_date <= last_day")
            .groupBy("cancellation_id").agg(F.min(F.datediff("txn_date", "day")).alias("days"), F.sum("amount_k").alias("k")))
    return (left.join(back, "cancellation_id", "left").groupBy("reason")
            .agg(F.count(F.lit(1)).alias("cancellations"), F.count("days").alias("returned"),
                 F.percentile("days", 0.5).alias("median_days"), F.coalesce(F.sum("k"), F.lit(0)).alias("k"))
            .select("reason", "cancellations", "returned", X.rate_pct(F.col("returned"), F.col("cancellations")).alias("returned_pct"),
                    "median_days", _money(F.col("k")).alias("revenue")))


def account_status_conflicts(customers_raw: DataFrame, merged: DataFrame, cancellations: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts whose churn flag contradicts corrections, cancellations or payments.

    ``merged`` holds the accounts with all corrections applied."""
    ends = cancellations.groupBy("customer_id").agg(F.max(X.parse_date("ended_on")).alias("last_ended_on"))
    paid = transactions.groupBy("customer_id").agg(F.max("txn_date").alias("last_txn_date"))
    churned, ended = F.col("is_churned") == 1, F.col("last_ended_on").isNotNull()
    paid_later = F.coalesce(F.col("last_txn_date") > F.col("last_ended_on"), F.lit(False))
    conflicts = {"outdated_flag": ~F.col("is_churned").eqNullSafe(F.col("latest")), "no_cancellation": churned & ~ended,
                 "paid_after_end": churned & paid_later, "not_flagged": (F.col("is_churned") == 0) & ended & ~paid_later}
    return (customers_raw.select("customer_id", "is_churned")
            .join(merged.select("customer_id", F.col("is_churned").alias("latest")), "customer_id", "left")
            .join(ends, "customer_id", "left").join(paid, "customer_id", "left")
            .select("customer_id", "is_churned", "last_ended_on", "last_txn_date", *(x.alias(c) for c, x in conflicts.items()))
            .where(" or ".join(conflicts)))
