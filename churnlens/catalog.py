"""Runnable reports: each function takes a session and a data folder holding
the raw Parquet tables (customers_raw, transactions_raw, customer_updates,
cancellations) and returns the report as a DataFrame.

These are the entry points a scheduler or notebook calls.  They read the
raw tables under declared schemas, apply the cleaning recipes and hand the
clean DataFrames to the operators in ``churnlens.operators`` and
``churnlens.plans``.  Jobs with side effects (stored tables, streams) write
under the session's checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.operators import cleaning, history, quality, staging
from churnlens.operators.versioned import VersionedTable
from churnlens.plans import analytics as A
from churnlens.plans import clean_tables as clean
from churnlens.plans import erasure, forecast, job, model, movements, retention
from churnlens.plans.clean_tables import stored_customers, stored_transactions
from churnlens.session import job_folder, table_path
from churnlens.sources import incremental, ingest, synthetic
from churnlens.sources.tables import read_raw, sql_query
from churnlens.streaming import jobs as streams

# What sql_on_clean_tables answers unless it is given another statement.
REVENUE_BY_PLAN_AND_PRODUCT = """
SELECT c.plan, t.product_type, COUNT(*) AS txns, COUNT(DISTINCT t.customer_id) AS customers, SUM(t.amount) AS revenue
FROM customers c JOIN transactions t ON c.customer_id = t.customer_id
GROUP BY c.plan, t.product_type
"""

# As-of moment of the point-in-time account report.
PROFILE_AS_OF = "2023-01-01 00:00:00"


# ---------------------------------------------------------------- inputs

def customers_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "customers_raw")


def transactions_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "transactions_raw")


def customer_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "customer_updates")


def cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir, "cancellations")


def _clean_pair(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Clean accounts and payments for the reports, cleaned once per input
    and read from the stored copy afterwards."""
    return clean.clean_tables(spark, data_dir)


def _stored(name: str, data_dir: str, df: DataFrame, since: int | None = None) -> DataFrame:
    """Stores a result as the table of its name, replacing earlier contents, and
    returns it from the store; what was staged for it ``since`` a mark goes."""
    spark = df.sparkSession
    out = VersionedTable(spark, job_folder(spark, name, data_dir), df.schema).write(df)
    if since is not None:
        staging.release(spark, since)
    return out


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, filled accounts with tenure and age band, stored (replacing
    earlier contents) and returned from the store."""
    return clean.clean_customers(spark, data_dir)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed, fenced and imputed row per payment, stored (replacing
    earlier contents, partitioned by month) and returned from the store."""
    return clean.clean_transactions(spark, data_dir)


# ---------------------------------------------------------------- cleaning audits

def first_copy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.first_copies(transactions_raw(spark, data_dir))


def amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.amount_quartiles(transactions_raw(spark, data_dir))


def approx_amount_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.amount_quartiles(transactions_raw(spark, data_dir), exact=False)


def approx_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean payments with approximate fences and median, for amount columns
    whose distinct values are too many for exact quantiles."""
    return cleaning.clean_transactions(transactions_raw(spark, data_dir), exact=False)


def cleaning_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_medians(customers_raw(spark, data_dir), transactions_raw(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_audit(customers_raw(spark, data_dir), transactions_raw(spark, data_dir))


# ---------------------------------------------------------------- account segments

def churn_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_plan(stored_customers(spark, data_dir))


def churn_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_age_group(stored_customers(spark, data_dir))


def churn_by_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_segment_cube(stored_customers(spark, data_dir))


def highest_churn_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.highest_churn_segments(stored_customers(spark, data_dir))


def longest_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.longest_tenure(stored_customers(spark, data_dir))


# ---------------------------------------------------------------- payments only

def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_trend(stored_transactions(spark, data_dir))


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.quarterly_revenue(stored_transactions(spark, data_dir))


def daily_payment_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.daily_payment_volume(stored_transactions(spark, data_dir))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_by_product(stored_transactions(spark, data_dir))


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_by_channel(stored_transactions(spark, data_dir))


def rolling_three_month_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.rolling_three_month_revenue(stored_transactions(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.month_over_month_growth(stored_transactions(spark, data_dir))


# ---------------------------------------------------------------- payments with accounts

def customer_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_transactions(*_clean_pair(spark, data_dir))


def spend_by_churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.spend_by_churn_status(*_clean_pair(spark, data_dir))


def revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_by_city(*_clean_pair(spark, data_dir))


def monthly_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.monthly_revenue_by_plan(*_clean_pair(spark, data_dir))


def churned_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churned_share_by_month(*_clean_pair(spark, data_dir))


def signup_cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.signup_cohort_activity(*_clean_pair(spark, data_dir))


def customer_spend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.customer_spend_profile(*_clean_pair(spark, data_dir))


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.top_spenders(*_clean_pair(spark, data_dir))


def days_to_first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.days_to_first_payment(*_clean_pair(spark, data_dir))


def inactive_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.inactive_customers(*_clean_pair(spark, data_dir))


def transactions_before_signup(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.transactions_before_signup(*_clean_pair(spark, data_dir))


def orphan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    cust, txn = _clean_pair(spark, data_dir)
    return A.orphan_transactions(cust, txn, customers_raw(spark, data_dir))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.revenue_concentration(*_clean_pair(spark, data_dir))


def churn_by_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_frequency(*_clean_pair(spark, data_dir))


def churn_by_last_payment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_last_payment_month(*_clean_pair(spark, data_dir))


def churn_by_primary_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_primary_channel(*_clean_pair(spark, data_dir))


# ---------------------------------------------------------------- quality checks

def _raw_pair(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"customers_raw": customers_raw(spark, data_dir),
            "transactions_raw": transactions_raw(spark, data_dir)}


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_counts(_raw_pair(spark, data_dir))


def duplicate_transaction_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(transactions_raw(spark, data_dir), ["transaction_id"])


def amount_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.iqr_outliers(transactions_raw(spark, data_dir), "amount")


def invalid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.invalid_range(customers_raw(spark, data_dir), "age")


def negative_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.negative_values(transactions_raw(spark, data_dir), "amount")


def quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed list of non-zero findings, stored as a table (replaced on
    every run) and returned from the store."""
    issues = quality.quality_issues(customers_raw(spark, data_dir), transactions_raw(spark, data_dir))
    return _stored("quality_issues", data_dir, issues).orderBy("seq")


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    c = spark.read.parquet(table_path(data_dir, "customers_raw"))
    t = spark.read.parquet(table_path(data_dir, "transactions_raw"))
    return (quality.schema_conformance(c, "customers_raw")
            .unionByName(quality.schema_conformance(t, "transactions_raw"))
            .orderBy("table_name", "_pos").drop("_pos"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = _raw_pair(spark, data_dir)
    tables["customer_updates"] = customer_updates(spark, data_dir)
    return quality.column_profile(tables)


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.category_value_counts({
        "customers_raw": (customers_raw(spark, data_dir), ["gender", "city", "plan"]),
        "transactions_raw": (transactions_raw(spark, data_dir), ["product_type", "channel"]),
    })


def late_arrival_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_summary(cleaning.first_copies(transactions_raw(spark, data_dir)))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_conflicts(transactions_raw(spark, data_dir))


# ---------------------------------------------------------------- corrections

def customers_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all corrections into the stored account table.

    Each run merges the corrections stored so far with the current raw accounts,
    then the delivered corrections.  The merge keeps, per field, the newest
    correction by event time, so a repeated batch leaves the rows unchanged."""
    accounts = history.account_state(customers_raw(spark, data_dir))
    table = VersionedTable(spark, job_folder(spark, "customers_upsert", data_dir), accounts.schema)
    stored = table.read()
    if stored is not None:
        accounts = history.rebase(accounts, stored)
    return history.account_view(table.write(history.merge_corrections(accounts, customer_updates(spark, data_dir))))


def customer_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.customer_at_date(customers_raw(spark, data_dir), customer_updates(spark, data_dir),
                                    PROFILE_AS_OF)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each account, stored (replacing earlier contents) and
    returned from the store."""
    return _stored("customer_history", data_dir, history.customer_history(customers_raw(spark, data_dir), customer_updates(spark, data_dir)))


def plan_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.plan_transitions(customers_raw(spark, data_dir), customer_updates(spark, data_dir))


def monthly_churn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.monthly_churn_events(customers_raw(spark, data_dir),
                                        customer_updates(spark, data_dir))


# ---------------------------------------------------------------- approximate dashboards

def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct paying accounts per month by HyperLogLog++ (about 1% error),
    a fixed-size sketch per month instead of an exact distinct shuffle."""
    first = cleaning.first_copies(transactions_raw(spark, data_dir))
    return (first.groupBy(X.month_label(X.parse_date("txn_date")).alias("txn_month"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.approx_count_distinct("customer_id", 0.01).alias("active_customers_est"))
            .orderBy("txn_month"))


# ---------------------------------------------------------------- ingestion and loading

def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_customers(spark, table_path(data_dir, "customers_raw"),
                                   job_folder(spark, "ingest_customers", data_dir))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_transactions(spark, table_path(data_dir, "transactions_raw"),
                                      job_folder(spark, "ingest_transactions", data_dir))


def transactions_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return incremental.load_incrementally(spark, transactions_raw(spark, data_dir),
                                          job_folder(spark, "transactions_incremental_load", data_dir))


# ---------------------------------------------------------------- streams
# Each call goes on where the last one over the same data folder ended: it
# processes the files that have arrived since and returns the whole result.

def stream_first_copy_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_first_copy_transactions(
        spark, table_path(data_dir, "transactions_raw"), job_folder(spark, "stream_first_copy", data_dir))


def stream_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_monthly_trend(
        spark, table_path(data_dir, "transactions_raw"), job_folder(spark, "stream_monthly_trend", data_dir))


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_quality_counts(
        spark, table_path(data_dir, "transactions_raw"), customers_raw(spark, data_dir),
        job_folder(spark, "stream_quality_counts", data_dir))


def stream_hourly_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_hourly_arrivals(
        spark, table_path(data_dir, "transactions_raw"), job_folder(spark, "stream_hourly_arrivals", data_dir))


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.stream_customer_upsert(
        spark, customers_raw(spark, data_dir), table_path(data_dir, "customer_updates"),
        job_folder(spark, "stream_customer_upsert", data_dir))


# ---------------------------------------------------------------- model, generator, job

def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.churn_risk_scores(*_clean_pair(spark, data_dir))


def synthetic_churn_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic dirty payments sized like the delivered tables (same account
    and payment counts), ready for the checks and cleaning."""
    n_customers = customers_raw(spark, data_dir).count()
    n_transactions = transactions_raw(spark, data_dir).count()
    return synthetic.gen_transactions(spark, n_transactions, max(n_customers, 1))


def churn_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole job (checks, cleaning, stored tables, report); every run
    replaces the outputs of the one before."""
    return job.run_churn_report(spark, data_dir)


def churn_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The long-format report table of a run of the job over the current input."""
    job.run_churn_report(spark, data_dir)
    return job.output(spark, data_dir, "report", job.REPORT).read().orderBy("section_no", "row_no")


def churn_by_payment_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.churn_by_payment_gap(*_clean_pair(spark, data_dir))


def refund_share_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.refund_share_by_plan(*_clean_pair(spark, data_dir))


# ---------------------------------------------------------------- retention and value

def survival_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.survival_by_plan(stored_customers(spark, data_dir), cancellations(spark, data_dir))


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.customer_lifetime_value(*_clean_pair(spark, data_dir), cancellations(spark, data_dir))


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.cohort_retention_curve(*_clean_pair(spark, data_dir))


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.rfm_scores(*_clean_pair(spark, data_dir))


def plan_change_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention.plan_change_effect(customers_raw(spark, data_dir), customer_updates(spark, data_dir),
                                        stored_transactions(spark, data_dir), cancellations(spark, data_dir))


def retention_target_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current accounts to contact, stored (replacing earlier contents) and returned from the store."""
    return _stored("retention_target_list", data_dir, retention.retention_target_list(*_clean_pair(spark, data_dir)))


# ---------------------------------------------------------------- movements and forecasts

def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.revenue_movements(stored_transactions(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return movements.revenue_restatements(clean.transactions_with_arrival(spark, data_dir))


def win_back_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    ended = cancellations(spark, data_dir)
    spellings = quality.spelling_corrections(quality.category_value_counts({"cancellations": (ended, ["reason"])}))
    return movements.win_back_by_reason(ended, stored_transactions(spark, data_dir), spellings)


def account_status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = customers_raw(spark, data_dir)
    return movements.account_status_conflicts(raw, history.customers_upsert(raw, customer_updates(spark, data_dir)),
                                              cancellations(spark, data_dir), stored_transactions(spark, data_dir))


def churn_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts as known on the first of each month, stored (replacing earlier
    contents) and returned from the store."""
    return _stored("churn_training_set", data_dir, forecast.training_set(
        stored_customers(spark, data_dir), clean.transactions_with_arrival(spark, data_dir),
        customer_updates(spark, data_dir), cancellations(spark, data_dir)))


def churn_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.early_warning(churn_training_set(spark, data_dir))


# ---------------------------------------------------------------- data protection

def erase_former_accounts(spark: SparkSession, data_dir: str, customer_ids: DataFrame | None = None) -> DataFrame:
    """Erases accounts from the stored tables: the given ones, or those that left before 2023."""
    return erasure.erase_accounts(spark, data_dir, customer_ids)


# ---------------------------------------------------------------- monitoring and ad-hoc queries

def spelling_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spelling_corrections(quality.category_value_counts({
        "customers_raw": (customers_raw(spark, data_dir), ["gender", "city", "plan"]),
        "transactions_raw": (transactions_raw(spark, data_dir), ["product_type", "channel"]),
        "cancellations": (cancellations(spark, data_dir), ["reason"]),
    }))


def load_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad rows per arrival day, stored (replacing earlier contents) and returned from the store."""
    start = staging.mark()
    return _stored("load_quality_monitor", data_dir, quality.load_quality(transactions_raw(spark, data_dir)), start)


def sql_on_clean_tables(spark: SparkSession, data_dir: str, statement: str = REVENUE_BY_PLAN_AND_PRODUCT) -> DataFrame:
    """Answers a SELECT over the stored clean tables ``customers`` and ``transactions``.

    Cleaning runs only if these files have not been cleaned yet.  Afterwards the
    session's SQL finds both tables under their names as well."""
    clean.publish(spark, data_dir)
    return sql_query(spark, statement)
