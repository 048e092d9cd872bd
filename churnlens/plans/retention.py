"""Retention and value of accounts: how long they stay, what they are worth
and whom to contact.

Payments meet accounts only after they are reduced to one row per account (or
per account and day), as in ``plans.analytics``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.functions.selection import exact_quantiles, values_at_ranks
from churnlens.functions.stats import attach
from churnlens.operators.history import plan_changes
from churnlens.operators.staging import stage
from churnlens.plans.analytics import highest_churn_segments, payment_counts, per_account

# First day of the payment records.
PAYMENTS_FROM = "2022-01-01"
DAYS_PER_MONTH = 30
# Days before and after a plan change that are compared.
EFFECT_DAYS = 90
# Plan changes with payment records for all these days.
CHANGES_BETWEEN = ("2022-04-01", "2023-10-03")


def _money(k: str) -> F.Column:
    return F.coalesce((F.col(k).cast("decimal(38,0)") / 1000).cast("double"), F.lit(0.0))


def tenures(customers: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Accounts with ``tenure``, the days from signup to their end.

    A churned account ended with its latest cancellation; without one its end
    is unknown and it is left out.  Others are measured to the fixed tenure
    date, whatever earlier cancellations they have."""
    ends = cancellations.groupBy("customer_id").agg(F.max(X.parse_date("ended_on")).alias("_end"))
    end = F.when(F.col("is_churned") == 1, F.col("_end")).otherwise(F.lit(X.TENURE_AS_OF).cast("date"))
    return (customers.join(ends, "customer_id", "left").withColumn("tenure", F.datediff(end, "signup_date"))
            .where("tenure is not null").drop("_end"))


def survival_by_plan(customers: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per plan, the estimated share of accounts that stay beyond each day of
    tenure (Kaplan-Meier: current accounts count as long as they were seen).
    The windows run over one row per plan and day, not over accounts."""
    days = tenures(customers, cancellations).groupBy("plan", F.col("tenure").alias("tenure_day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_churned") == 1).alias("ended"))
    later = Window.partitionBy("plan").orderBy(F.desc("tenure_day"))
    earlier = Window.partitionBy("plan").orderBy("tenure_day")
    return (days.withColumn("at_risk", F.sum("n").over(later)).where("ended > 0")
            .withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(earlier))
            .select("plan", "tenure_day", "at_risk", "ended", "survival"))


def customer_lifetime_value(customers: DataFrame, transactions: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Revenue of each account so far, and what its monthly spend and its
    plan's monthly churn rate let expect.  Churned accounts expect nothing;
    the expectation is null where the plan has no churn rate above zero."""
    rates = (tenures(customers, cancellations).groupBy("plan")
             .agg(F.count_if(F.col("is_churned") == 1).alias("ended"), (F.sum("tenure") / DAYS_PER_MONTH).alias("months"))
             .select("plan", F.when(F.col("months") != 0, F.col("ended") / F.col("months")).alias("monthly_churn_rate")))
    since = F.greatest("signup_date", F.lit(PAYMENTS_FROM).cast("date"))
    months = F.greatest(F.datediff(F.lit(X.TENURE_AS_OF).cast("date"), since) / DAYS_PER_MONTH, F.lit(1.0))
    expected = (F.when(F.col("is_churned") == 1, 0.0)
                .when(F.col("monthly_churn_rate") != 0, F.col("monthly_spend") / F.col("monthly_churn_rate")))
    return (customers.join(per_account(transactions), "customer_id", "left").join(rates, "plan", "left")
            .withColumn("revenue_to_date", _money("amount_k"))
            .withColumn("monthly_spend", F.col("revenue_to_date") / months)
            .withColumn("expected_revenue", expected)
            .select("customer_id", "plan", "is_churned", "revenue_to_date", "monthly_spend", "monthly_churn_rate",
                    "expected_revenue", (F.col("revenue_to_date") + F.col("expected_revenue")).alias("lifetime_value")))


def cohort_retention_curve(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per signup month, how many paying accounts still pay ``month_no`` months
    after their first payment, of those whose first payment is that long ago.
    Accounts are counted per first and last month before months are listed."""
    def month(c: str) -> F.Column:
        return F.year(c) * 12 + F.month(c)

    spans = (transactions.groupBy("customer_id").agg(F.min("txn_date").alias("first"), F.max("txn_date").alias("last"))
             .join(customers.select("customer_id", X.month_label("signup_date").alias("cohort")), "customer_id")
             .groupBy("cohort", month("first").alias("first"), month("last").alias("last")).agg(F.count(F.lit(1)).alias("n")))
    spans = stage(spans, "paying_spans")
    listed = attach(spans, spans.agg(F.max("last").alias("newest"))).select(
        "cohort", "n", (F.col("last") - F.col("first")).alias("kept"),
        F.explode(F.sequence(F.lit(0), F.col("newest") - F.col("first"))).alias("month_no"))
    return (listed.groupBy("cohort", "month_no")
            .agg(F.sum("n").alias("eligible"),
                 F.sum(F.when(F.col("month_no") <= F.col("kept"), F.col("n")).otherwise(0)).alias("retained"))
            .withColumn("retained_pct", X.rate_pct(F.col("retained"), F.col("eligible"))))


def rfm_scores(customers: DataFrame, transactions: DataFrame, scores: int = 5) -> DataFrame:
    """Recency, frequency and money spent of each paying account, each scored
    from 1 to ``scores`` by the share of accounts that do strictly worse.

    A score needs only the values at a few ranks, so accounts are never put in
    one global order."""
    acc = (transactions.groupBy("customer_id")
           .agg(F.max("txn_date").alias("_last"), F.count(F.lit(1)).alias("frequency"), F.sum(X.thousandths("amount")).alias("_k"))
           .join(customers.select("customer_id"), "customer_id")
           .select("customer_id", F.datediff(F.lit(X.TENURE_AS_OF).cast("date"), "_last").alias("recency_days"),
                   "frequency", X.money_total(F.col("_k")).alias("monetary")))
    acc = stage(acc, "paying_accounts")

    def ranks(n: int) -> list[int]:
        # k of ``scores`` parts of all accounts do worse than a value if the last of so many does.
        return [-(-k * n // scores) - 1 for k in range(1, scores)]

    def score(value: F.Column) -> F.Column:
        n, cuts = values_at_ranks(acc, value, ranks)
        return sum(((value > cuts[r]).cast("int") for r in ranks(n) if n), F.lit(1))

    return acc.select("*", score(-F.col("recency_days")).alias("recency_score"),
                      score(F.col("frequency")).alias("frequency_score"), score(F.col("monetary")).alias("monetary_score"))


def retention_target_list(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Current accounts worth contacting, with the reasons: the plan or the age
    band of highest churn, or a payment count in the lowest quarter."""
    def segment(dimension: str) -> F.Column:
        return F.max(F.when(F.col("dimension") == dimension, F.col("segment"))).alias(f"_{dimension}")

    counts = payment_counts(customers, transactions)
    _, (low,) = exact_quantiles(counts, "n", [0.25])
    reasons = {"risk_plan": F.col("plan") == F.col("_plan"), "risk_age_group": F.col("age_group") == F.col("_age_group"),
               "low_activity": F.col("txn_count") <= F.lit(low)}
    acc = customers.where("is_churned = 0").join(counts.select("customer_id", F.col("n").alias("txn_count")), "customer_id")
    acc = attach(acc, highest_churn_segments(customers).agg(segment("plan"), segment("age_group")))
    return (acc.select("customer_id", "plan", "age_group", "txn_count",
                       *(F.coalesce(x, F.lit(False)).alias(name) for name, x in reasons.items()))
            .withColumn("reasons", sum((F.col(name).cast("int") for name in reasons), F.lit(0))).where("reasons > 0"))


def plan_change_effect(customers_raw: DataFrame, updates: DataFrame, transactions: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Per kind of plan change, what the accounts paid in the days before and
    after, and how many changes a cancellation followed.

    Time is cut into periods of as many days as are compared.  A change meets the
    account's events of the three periods that it can reach, with payments summed
    per day, so an account with many changes and payments stays spread out."""
    def period(day: F.Column) -> F.Column:
        return F.floor(F.unix_date(day) / EFFECT_DAYS)

    day = F.to_date("updated_at")
    changes = (plan_changes(customers_raw, updates).where(day.between(*(F.lit(x).cast("date") for x in CHANGES_BETWEEN)))
               .select("customer_id", "update_id", "from_plan", "to_plan", day.alias("_day"), F.explode(
                   F.sequence(period(F.date_sub(day, EFFECT_DAYS)), period(F.date_add(day, EFFECT_DAYS - 1)))).alias("_period")))
    ends = cancellations.select("customer_id", X.parse_date("ended_on").alias("_on"), F.lit(1).alias("_end")).distinct()
    paid = per_account(transactions, "txn_date").select("customer_id", F.col("txn_date").alias("_on"), "amount_k")
    events = paid.unionByName(ends, allowMissingColumns=True).withColumn("_period", period(F.col("_on")))
    since = F.datediff("_on", "_day")
    before, after = since.between(-EFFECT_DAYS, -1), since.between(0, EFFECT_DAYS - 1)
    return (changes.join(events, ["customer_id", "_period"], "left")
            .groupBy("from_plan", "to_plan", "update_id")
            .agg(F.sum(F.when(before, F.col("amount_k"))).alias("before"), F.sum(F.when(after, F.col("amount_k"))).alias("after"),
                 F.coalesce(F.max(F.when(after, F.col("_end"))), F.lit(0)).alias("ended"))
            .groupBy("from_plan", "to_plan")
            .agg(F.count(F.lit(1)).alias("n_changes"), F.sum("before").alias("before"), F.sum("after").alias("after"),
                 F.sum("ended").alias("ended"))
            .select("from_plan", "to_plan", "n_changes", _money("before").alias("spend_before"), _money("after").alias("spend_after"),
                    "ended", X.rate_pct(F.col("ended"), F.col("n_changes")).alias("ended_pct")))
