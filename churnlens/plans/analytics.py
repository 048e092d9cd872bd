"""Churn and revenue queries over the clean tables.

Inputs are the clean accounts (``clean_customers``) and clean payments
(``clean_transactions``).  Two rules shape every plan here:

* Payments are aggregated per account (or per account and month) *before*
  they meet the accounts table.  One account may hold a large share of all
  payments; after the pre-aggregation it is one row like any other, so the
  join never sees the skew and shuffles far fewer rows.
* Money is summed exactly as whole thousandths and rounded half away from
  zero from that exact value (see ``functions.expressions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.functions.selection import exact_quantiles
from churnlens.operators.ranking import global_row_number


# ---------------------------------------------------------------- shared pieces

def _money_sum() -> F.Column:
    return F.sum(X.thousandths("amount")).alias("amount_k")


def _exact_money(k: str = "amount_k") -> F.Column:
    """Exact thousandths sum as a double (no floating summation error)."""
    return (F.col(k).cast("decimal(38,0)") / F.lit(1000)).cast("double")


def per_account(transactions: DataFrame, *extra_keys: str) -> DataFrame:
    """Payments reduced to one row per account (and extra keys): n, amount_k."""
    return transactions.groupBy("customer_id", *extra_keys).agg(
        F.count(F.lit(1)).alias("n"), _money_sum())


def churn_rate(customers: DataFrame, by: str, count_name: str = "customers") -> DataFrame:
    """Accounts, churned accounts and churn rate (1 decimal) per value of ``by``."""
    return (customers.groupBy(by)
            .agg(F.count(F.lit(1)).alias(count_name),
                 F.sum("is_churned").cast("long").alias("churned"))
            .withColumn("churn_rate_pct", X.rate_pct(F.col("churned"), F.col(count_name))))


def customer_transactions(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each clean payment with its clean account's attributes (inner join).

    Row-level, so it cannot be pre-aggregated.  Each task keeps its accounts in
    memory and lets payments pass by: one account may make a large share of all
    payments, which a merge join would first sort in one task.  Adaptive
    execution splits that account's part of the join once it is large."""
    acc = customers.select("customer_id", "plan", "city", "age_group", "is_churned").hint("shuffle_hash")
    return (transactions.join(acc, "customer_id")
            .select("transaction_id", "customer_id", "txn_date", "amount", "product_type",
                    "channel", "txn_month", "plan", "city", "age_group", "is_churned"))


# ---------------------------------------------------------------- account segments

def churn_by_plan(customers: DataFrame) -> DataFrame:
    return (churn_rate(customers, "plan", "total_customers")
            .orderBy(F.desc("churn_rate_pct"), F.asc("plan")))


def churn_by_age_group(customers: DataFrame) -> DataFrame:
    return churn_rate(customers, "age_group").orderBy(F.asc_nulls_first("age_group"))


def churn_by_segment_cube(customers: DataFrame) -> DataFrame:
    """Churn for every subset of (plan, age_group, gender, city), subtotals and
    grand total included; grouping_level has bit 1 for plan rolled up, 2 for
    age_group, 4 for gender and 8 for city."""
    dims = ["plan", "age_group", "gender", "city"]
    level = sum(F.grouping(d) * (1 << i) for i, d in enumerate(dims))
    return (customers.cube(*dims)
            .agg(level.cast("int").alias("grouping_level"),
                 F.count(F.lit(1)).alias("customers"),
                 F.sum("is_churned").cast("long").alias("churned"))
            .select("grouping_level", *dims, "customers", "churned",
                    X.rate_pct(F.col("churned"), F.col("customers")).alias("churn_rate_pct")))


def highest_churn_segments(customers: DataFrame, dims: tuple[str, ...] = ("plan", "age_group")) -> DataFrame:
    """The segment with the highest churn rate in each dimension, ties to the
    lowest label.  All dimensions are counted in one scan and one shuffle by
    unpivoting each account into one row per dimension."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("segment"))
                      for d in dims])
    long = customers.select("is_churned", F.inline(pairs))
    counts = long.groupBy("dimension", "segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("is_churned").cast("long").alias("churned"))
    w = Window.partitionBy("dimension").orderBy(
        F.desc(F.col("churned") / F.col("customers")), F.asc_nulls_first("segment"))
    order = F.create_map(*[x for i, d in enumerate(dims) for x in (F.lit(d), F.lit(i))])
    return (counts.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
            .orderBy(order[F.col("dimension")])
            .select("dimension", "segment", "customers",
                    X.rate_pct(F.col("churned"), F.col("customers")).alias("churn_rate_pct")))


def longest_tenure(customers: DataFrame, k: int = 10) -> DataFrame:
    return (customers.orderBy(F.desc("tenure_days"), F.asc("customer_id")).limit(k)
            .select("customer_id", "city", "plan", "tenure_days"))


# ---------------------------------------------------------------- payments only

def monthly_trend(transactions: DataFrame, limit: int = 12) -> DataFrame:
    """Payments, revenue and active accounts for the earliest ``limit`` months."""
    return (transactions.groupBy("txn_month")
            .agg(F.count(F.lit(1)).alias("transactions"), _money_sum(),
                 F.count_distinct("customer_id").alias("active_customers"))
            .orderBy("txn_month").limit(limit)
            .select("txn_month", "transactions",
                    X.money_total(F.col("amount_k")).alias("total_revenue"),
                    "active_customers"))


def quarterly_revenue(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("txn_quarter")
            .agg(F.count(F.lit(1)).alias("transactions"), _money_sum(),
                 F.count_distinct("customer_id").alias("active_customers"))
            .orderBy("txn_quarter")
            .select("txn_quarter", "transactions",
                    X.money_total(F.col("amount_k")).alias("revenue"), "active_customers"))


def daily_payment_volume(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("txn_date")
            .agg(F.count(F.lit(1)).alias("transactions"), _money_sum(),
                 F.count_distinct("customer_id").alias("active_customers"))
            .orderBy("txn_date")
            .select("txn_date", "transactions", _exact_money().alias("revenue"), "active_customers"))


def revenue_by_product(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("product_type")
            .agg(F.count(F.lit(1)).alias("txns"), _money_sum())
            .select("product_type", "txns", X.money_total(F.col("amount_k")).alias("revenue"))
            .orderBy(F.desc("revenue"), F.asc("product_type")))


def revenue_by_channel(transactions: DataFrame) -> DataFrame:
    return (transactions.groupBy("channel")
            .agg(F.count(F.lit(1)).alias("txns"), _money_sum(),
                 F.count_distinct("customer_id").alias("active_customers"))
            .select("channel", "txns", X.money_total(F.col("amount_k")).alias("revenue"),
                    "active_customers")
            .orderBy(F.desc("revenue"), F.asc("channel")))


def monthly_revenue(transactions: DataFrame) -> DataFrame:
    """Per month present: month index (year*12 + month - 1), exact revenue in
    thousandths and active accounts."""
    return (transactions.groupBy("txn_month")
            .agg(_money_sum(), F.count_distinct("customer_id").alias("active_customers"))
            .withColumn("month_idx", _month_index(F.col("txn_month"))))


def _month_index(label: F.Column) -> F.Column:
    return (F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1)


def rolling_three_month_revenue(transactions: DataFrame) -> DataFrame:
    """Monthly revenue with the total of this and the two preceding calendar
    months.  Each month's revenue is fanned out to the three months whose
    window contains it and summed there, so no ordered window is needed."""
    monthly = monthly_revenue(transactions).select("txn_month", "month_idx", "amount_k")
    spread = (monthly.select("month_idx", "amount_k",
                             F.explode(F.array(F.lit(0), F.lit(1), F.lit(2))).alias("_shift"))
              .groupBy((F.col("month_idx") + F.col("_shift")).alias("month_idx"))
              .agg(F.sum("amount_k").alias("amount_3m")))
    return (monthly.join(spread, "month_idx", "left")
            .orderBy("txn_month")
            .select("txn_month", _exact_money("amount_k").alias("revenue"),
                    _exact_money("amount_3m").alias("revenue_3m")))


def month_over_month_growth(transactions: DataFrame) -> DataFrame:
    """Monthly revenue and active accounts against the previous calendar month."""
    monthly = monthly_revenue(transactions)
    prev = monthly.select((F.col("month_idx") + 1).alias("month_idx"),
                          F.col("amount_k").alias("prev_k"))
    revenue = _exact_money("amount_k")
    prev_revenue = _exact_money("prev_k")
    growth = F.when(F.col("prev_k") != 0,
                    ((F.col("amount_k") - F.col("prev_k")).cast("double") * 100.0
                     / F.col("prev_k").cast("double")))
    return (monthly.join(prev, "month_idx", "left").orderBy("txn_month")
            .select("txn_month", revenue.alias("revenue"), "active_customers",
                    prev_revenue.alias("prev_revenue"), growth.alias("growth_pct")))


# ---------------------------------------------------------------- payments with accounts

def spend_by_churn_status(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    acc = per_account(transactions).join(customers.select("customer_id", "is_churned"), "customer_id")
    return (acc.groupBy("is_churned")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("n").alias("n"), F.sum("amount_k").alias("amount_k"))
            .orderBy("is_churned")
            .select("is_churned", X.churn_status("is_churned").alias("status"), "customers",
                    X.money_mean(F.col("amount_k"), F.col("n")).alias("avg_txn_amount"),
                    X.money_total(F.col("amount_k")).alias("total_spend")))


def revenue_by_city(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    acc = per_account(transactions).join(customers.select("customer_id", "city"), "customer_id")
    return (acc.groupBy("city")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum("n").alias("n"), F.sum("amount_k").alias("amount_k"))
            .select("city", "customers",
                    X.money_total(F.col("amount_k")).alias("total_revenue"),
                    X.money_mean(F.col("amount_k"), F.col("n")).alias("avg_spend"))
            .orderBy(F.desc("total_revenue"), F.asc("city")))


def monthly_revenue_by_plan(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    acc = (per_account(transactions, "txn_month")
           .join(customers.select("customer_id", "plan"), "customer_id"))
    return (acc.groupBy("txn_month", "plan")
            .agg(F.sum("n").alias("transactions"), F.sum("amount_k").alias("amount_k"),
                 F.count(F.lit(1)).alias("customers"))
            .orderBy("txn_month", "plan")
            .select("txn_month", "plan", "transactions",
                    X.money_total(F.col("amount_k")).alias("revenue"), "customers"))


def churned_share_by_month(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Share of each month's paying accounts flagged churned (current flag)."""
    active = transactions.select("txn_month", "customer_id").distinct()
    acc = active.join(customers.select("customer_id", "is_churned"), "customer_id")
    return (acc.groupBy("txn_month")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.sum("is_churned").cast("long").alias("churned"))
            .orderBy("txn_month")
            .select("txn_month", "active_customers", "churned",
                    X.rate_pct(F.col("churned"), F.col("active_customers")).alias("churn_rate_pct")))


def signup_cohort_activity(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """For each signup-month cohort, the share of its accounts paying in each month."""
    acc = customers.select("customer_id", X.month_label("signup_date").alias("cohort"))
    sizes = acc.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (transactions.select("customer_id", "txn_month").distinct()
              .join(acc, "customer_id")
              .groupBy("cohort", "txn_month").agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort")
            .orderBy("cohort", "txn_month")
            .select("cohort", "txn_month", "cohort_size", "active_customers",
                    X.rate_pct(F.col("active_customers"), F.col("cohort_size")).alias("active_pct")))


def customer_spend_profile(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """One feature row per clean account, accounts without payments included."""
    stats = transactions.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("txn_count"), _money_sum(),
        F.min("txn_date").alias("first_txn_date"), F.max("txn_date").alias("last_txn_date"),
        F.count_distinct("txn_month").alias("active_months"))
    prof = customers.select("customer_id", "plan", "age_group", "city", "is_churned",
                            "tenure_days").join(stats, "customer_id", "left")
    count = F.coalesce(F.col("txn_count"), F.lit(0)).cast("long")
    return prof.select(
        "customer_id", "plan", "age_group", "city", "is_churned", "tenure_days",
        count.alias("txn_count"),
        F.coalesce(_exact_money(), F.lit(0.0)).alias("total_spend"),
        (F.col("amount_k").cast("double") / (F.col("txn_count") * 1000).cast("double"))
        .alias("avg_amount"),
        "first_txn_date", "last_txn_date",
        F.coalesce(F.col("active_months"), F.lit(0)).cast("long").alias("active_months"))


def top_spenders(customers: DataFrame, transactions: DataFrame, k: int = 10) -> DataFrame:
    acc = per_account(transactions).join(customers.select("customer_id", "city", "plan"), "customer_id")
    return (acc.orderBy(F.desc("amount_k"), F.asc("customer_id")).limit(k)
            .select("customer_id", "city", "plan", F.col("n").alias("txns"),
                    X.money_total(F.col("amount_k")).alias("total_spend")))


def days_to_first_payment(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    first = transactions.groupBy("customer_id").agg(F.min("txn_date").alias("first_txn_date"))
    return (customers.select("customer_id", "signup_date", "is_churned")
            .join(first, "customer_id")
            .select("customer_id", "signup_date", "first_txn_date",
                    F.datediff("first_txn_date", "signup_date").alias("days"), "is_churned"))


def inactive_customers(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    # One row per account and task before the join, however much an account pays.
    payers = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")).select("customer_id")
    return (customers.join(payers, "customer_id", "left_anti")
            .select("customer_id", "plan", "city", "is_churned", "tenure_days"))


def transactions_before_signup(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Accounts with payments dated strictly before their signup date.
    Payments are first reduced to one row per (account, day)."""
    daily = transactions.groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("n"))
    joined = daily.join(customers.select("customer_id", "signup_date"), "customer_id")
    agg = joined.groupBy("customer_id", "signup_date").agg(
        F.min("txn_date").alias("first_txn_date"),
        F.sum(F.when(F.col("txn_date") < F.col("signup_date"), F.col("n")).otherwise(0))
        .cast("long").alias("n_before"))
    return agg.where("n_before > 0").select("customer_id", "signup_date", "first_txn_date", "n_before")


def orphan_transactions(customers: DataFrame, transactions: DataFrame,
                        customers_raw: DataFrame) -> DataFrame:
    """Clean payments whose account is not a clean account; in_raw tells an
    account removed by cleaning from one never delivered."""
    acc = per_account(transactions).join(customers.select("customer_id"), "customer_id", "left_anti")
    raw_ids = customers_raw.select("customer_id", F.lit(True).alias("in_raw")).distinct()
    return (acc.join(raw_ids, "customer_id", "left")
            .select("customer_id", F.coalesce("in_raw", F.lit(False)).alias("in_raw"),
                    F.col("n").alias("txns"), _exact_money().alias("amount")))


def revenue_concentration(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Revenue share by spend decile of paying accounts (decile 1 = top).

    Ranks come from a distributed sort (``global_row_number``), not a
    single-partition window."""
    acc = per_account(transactions).join(customers.select("customer_id"), "customer_id")
    ranked = global_row_number(acc, [F.desc("amount_k"), F.asc("customer_id")])
    total = ranked.agg(F.count(F.lit(1)).alias("_n"), F.sum("amount_k").alias("_total"))
    dec = (ranked.crossJoin(F.broadcast(total))
           .withColumn("decile", F.ceil(F.col("rank") * 10 / F.col("_n")).cast("int")))
    return (dec.groupBy("decile")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("amount_k").alias("amount_k"),
                 F.first("_total").alias("_total"))
            .orderBy("decile")
            .select("decile", "customers", _exact_money().alias("revenue"),
                    (F.col("amount_k").cast("double") * 100.0 / F.col("_total").cast("double"))
                    .alias("revenue_share_pct")))


# ---------------------------------------------------------------- churn signals

def payment_counts(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every clean account with its number of clean payments (0 when none)."""
    counts = transactions.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (customers.select("customer_id", "is_churned").join(counts, "customer_id", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))


def churn_by_frequency(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Churn per quartile band of payment count (right-closed cuts at the exact
    quartiles of the count over all clean accounts)."""
    acc = payment_counts(customers, transactions)
    _, (c1, c2, c3) = exact_quantiles(acc, "n", [0.25, 0.5, 0.75])
    n = F.col("n")
    band = (F.when(n <= F.lit(c1), "Q1").when(n <= F.lit(c2), "Q2").when(n <= F.lit(c3), "Q3")
            .otherwise("Q4"))
    return (churn_rate(acc.withColumn("band", band), "band")
            .orderBy("band").select("band", "customers", "churned", "churn_rate_pct"))


def churn_by_last_payment_month(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    last = transactions.groupBy("customer_id").agg(F.max("txn_date").alias("_last"))
    acc = (customers.select("customer_id", "is_churned").join(last, "customer_id", "left")
           .withColumn("last_month", X.month_label("_last")))
    return churn_rate(acc, "last_month").orderBy(F.asc_nulls_first("last_month"))


def churn_by_primary_channel(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Churn by each paying account's most used channel (ties: lowest name)."""
    per = transactions.groupBy("customer_id", "channel").agg(F.count(F.lit(1)).alias("n"))
    best = (per.groupBy("customer_id")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("channel"))).alias("_b"))
            .select("customer_id", F.col("_b.channel").alias("primary_channel")))
    acc = best.join(customers.select("customer_id", "is_churned"), "customer_id")
    return churn_rate(acc, "primary_channel").orderBy("primary_channel")


# ---------------------------------------------------------------- further churn signals

# Bands of the longest gap, in days, between an account's consecutive payment days.
GAP_BANDS = [(0, 30, "0-30"), (31, 90, "31-90"), (91, 180, "91-180"), (181, None, "181+")]


def churn_by_payment_gap(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Churn rate by the longest gap between an account's consecutive payment
    days: a long silence is an early sign of churn.  Accounts with one
    payment day are 'single', accounts without clean payments 'none'.

    Payments are first reduced to distinct (account, day) pairs, so even the
    most active account has at most one row per calendar day in the window."""
    days = transactions.select("customer_id", "txn_date").distinct()
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    gaps = (days.withColumn("_gap", F.datediff("txn_date", F.lag("txn_date").over(w)))
            .groupBy("customer_id").agg(F.max("_gap").alias("max_gap"),
                                         F.count(F.lit(1)).alias("_days")))
    acc = customers.select("customer_id", "is_churned").join(gaps, "customer_id", "left")
    band = F.when(F.col("_days").isNull(), "none").when(F.col("_days") == 1, "single")
    for lo, hi, label in GAP_BANDS:
        cond = F.col("max_gap") >= lo if hi is None else F.col("max_gap").between(lo, hi)
        band = band.when(cond, label)
    order = F.create_map(*[x for i, b in enumerate(["none", "single"] + [g[2] for g in GAP_BANDS])
                           for x in (F.lit(b), F.lit(i))])
    return (churn_rate(acc.withColumn("gap_band", band), "gap_band")
            .orderBy(order[F.col("gap_band")])
            .select("gap_band", "customers", "churned", "churn_rate_pct"))


def refund_share_by_plan(customers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per plan of paying accounts: revenue, refund amounts and the share of
    revenue that refunds make up (refunds are recorded as positive amounts
    with product type 'Refund')."""
    refund = F.col("product_type") == "Refund"
    per = transactions.groupBy("customer_id").agg(
        F.sum(X.thousandths("amount")).alias("amount_k"),
        F.sum(F.when(refund, X.thousandths("amount")).otherwise(0)).alias("refund_k"))
    acc = per.join(customers.select("customer_id", "plan"), "customer_id")
    return (acc.groupBy("plan")
            .agg(F.count(F.lit(1)).alias("customers"), F.sum("amount_k").alias("amount_k"),
                 F.sum("refund_k").alias("refund_k"))
            .select("plan", "customers",
                    X.money_total(F.col("amount_k")).alias("revenue"),
                    X.money_total(F.col("refund_k")).alias("refunds"),
                    X.round_ratio(F.col("refund_k") * 100, F.col("amount_k"), 1).alias("refund_share_pct"))
            .orderBy(F.desc("refund_share_pct"), "plan"))
