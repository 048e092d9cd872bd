"""Forecasts of who leaves next, learned from accounts as they were known at the time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.plans.model import churn_probability
from churnlens.session import checkpoint_root

# First days of the months for which accounts are described.
SNAPSHOTS = [f"{y}-{m:02d}-01" for y in (2022, 2023) for m in range(1, 13) if "2022-04" <= f"{y}-{m:02d}" <= "2023-10"]
# Days looked back for payments, and ahead for cancellations.
DAYS = 90
# The last snapshot whose outcome was known when the newest one was taken.
LEARN_UNTIL = "2023-07-01"


def _month_after(day: Column) -> Column:
    """The first day of a month that comes next after ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def training_set(customers: DataFrame, transactions: DataFrame, updates: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Active accounts on the first of each month, as known then, and whether they left within 90 days.

    ``transactions`` has ``ingested_at`` beside the clean columns.  Every record is
    reduced to one row per account and snapshot that first knows it; what held
    before is carried forward over an account's few snapshots.  A payment counts
    from the snapshot that first knows it and stops with the one that no longer
    looks back on it, so it takes two rows, not one for each snapshot between."""
    days = F.array(*(F.lit(s).cast("date") for s in SNAPSHOTS))

    def snapshots(condition) -> Column:
        return F.filter(days, condition)

    def first_after(*times: str) -> Column:
        return F.try_element_at(snapshots(lambda s: reduce(Column.__and__, (s > F.col(t) for t in times))), F.lit(1))

    def known(df: DataFrame, snapshot: Column, **values: Column) -> DataFrame:
        return df.select("customer_id", snapshot.alias("snapshot"), *(x.alias(c) for c, x in values.items())).where("snapshot is not null")

    ends = cancellations.select("customer_id", X.parse_date("ended_on").alias("day"))
    leaving = snapshots(lambda s: F.col("day").between(s, F.date_add(s, DAYS - 1)))
    records = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        known(ends, first_after("day"), ended=F.col("day")),
        known(ends, F.explode(leaving), leaves=F.lit(1)),
        known(ends, days[0], ever_ended=F.lit(1)),
        known(updates.where("plan is not null"), first_after("updated_at"), corrected=F.struct("updated_at", "update_id", "plan")),
    ]).groupBy("customer_id", "snapshot").agg(*(F.max(c).alias(c) for c in ("ended", "leaves", "ever_ended", "corrected")))

    k, first = X.thousandths("amount"), F.greatest(days[0], _month_after(F.greatest("txn_date", F.to_date("ingested_at"))))
    stops = F.greatest("first", _month_after(F.date_add("txn_date", DAYS)))
    payments = (transactions.where("txn_date is not null and ingested_at is not null")
                .select("customer_id", "txn_date", k.alias("k"), first.alias("first"))
                .select("customer_id", F.inline(F.array(
                    F.struct(F.col("first").alias("snapshot"), F.lit(1).alias("n"), F.col("k").alias("k"), F.col("txn_date").alias("paid")),
                    F.struct(stops.alias("snapshot"), F.lit(-1).alias("n"), (-F.col("k")).alias("k"), F.lit(None).cast("date").alias("paid")))))
                .where(F.col("snapshot") <= days[len(SNAPSHOTS) - 1])
                .groupBy("customer_id", "snapshot").agg(F.sum("n").alias("n"), F.sum("k").alias("k"), F.max("paid").alias("paid")))

    # Each delivered account row is carried by itself, so that one delivered twice counts no payment twice.
    so_far = Window.partitionBy("_row").orderBy("snapshot")
    carried = (customers.withColumn("_row", F.monotonically_increasing_id()).withColumn("snapshot", F.explode(days))
               .join(payments, ["customer_id", "snapshot"], "left").join(records, ["customer_id", "snapshot"], "left")
               .withColumns({c: F.max(c).over(so_far) for c in ("paid", "ended", "ever_ended", "corrected")})
               .withColumns({c: F.sum(c).over(so_far) for c in ("n", "k")}))
    active = F.col("ended").isNull() | F.coalesce(F.col("paid") > F.col("ended"), F.lit(False))
    unknown_end = (F.col("is_churned") == 1) & F.col("ever_ended").isNull()
    return (carried.where((F.col("signup_date") < F.col("snapshot")) & active & ~unknown_end)
            .select("snapshot", "customer_id", F.coalesce("corrected.plan", "plan").alias("plan"),
                    F.datediff("snapshot", "signup_date").alias("tenure_days"), F.coalesce("n", F.lit(0)).cast("long").alias("payments_90d"),
                    F.coalesce((F.col("k").cast("decimal(38,0)") / 1000).cast("double"), F.lit(0.0)).alias("spend_90d"),
                    F.datediff("snapshot", "paid").alias("days_since_payment"), F.coalesce("leaves", F.lit(0)).alias("left_90d")))


def early_warning(examples: DataFrame) -> DataFrame:
    """The probability that each account of the newest snapshot leaves within 90 days
    (customer_id, leave_probability), learned from snapshots whose outcome was known by then.

    ``examples`` is read several times, so it should be a stored table."""
    checkpoint_root(examples.sparkSession)
    numeric = ["tenure_days", "payments_90d", "spend_90d", "days_since_payment"]
    rows = examples.select("customer_id", "snapshot", "plan", *(F.col(c).cast("double").alias(c) for c in ("tenure_days", "payments_90d", "left_90d")),
                           F.log1p("spend_90d").alias("spend_90d"), F.coalesce(F.col("days_since_payment").cast("double"), F.lit(10000.0)).alias("days_since_payment"))
    learn = rows.where(F.col("snapshot") <= F.lit(LEARN_UNTIL).cast("date")).withColumn("label", F.col("left_90d"))
    score = rows.where(F.col("snapshot") == F.lit(SNAPSHOTS[-1]).cast("date")).drop("left_90d")
    scored = churn_probability(learn, score, numeric, ["plan"], few_features=True)
    return scored.select("customer_id", F.col("churn_probability").alias("leave_probability"))
