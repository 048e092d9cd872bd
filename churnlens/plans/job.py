"""The end-to-end churn report job.

Checks the raw accounts and payments, cleans them, stores the findings, the clean
tables and a long-format report, and returns the run's row-count summary.  Every
output has one place per data folder and is replaced by the next run.  The report
reads the *stored* clean tables, so the cleaning lineage (de-duplication shuffle,
quantiles) runs once per run instead of once per report query.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.operators import quality, staging
from churnlens.operators.ranking import global_row_number
from churnlens.operators.versioned import VersionedTable
from churnlens.plans import analytics as A
from churnlens.plans.clean_tables import clean_customers, clean_transactions
from churnlens.session import job_folder
from churnlens.sources.tables import read_raw

ISSUES = T.StructType([
    T.StructField("seq", T.IntegerType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])
REPORT = T.StructType([
    T.StructField("section_no", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.StringType()),
])
SUMMARY = T.StructType([
    T.StructField("metric", T.StringType()),
    T.StructField("n_rows", T.LongType()),
])


class Section(NamedTuple):
    """A result in the report; its rows are ordered by a number, then by a text."""
    name: str
    rows: DataFrame
    number: Column
    text: Column


def report_table(sections: list[Section]) -> DataFrame:
    """Gathers results into one long table (section_no, section, row_no, field, value).

    The rows of all sections are numbered together by one distributed sort, so a
    section may be as large as it likes."""
    def cells(no: int, s: Section) -> DataFrame:
        fields = F.array(*(F.struct(F.lit(i).alias("at"), F.lit(c).alias("field"), F.col(c).cast("string").alias("value"))
                           for i, c in enumerate(s.rows.columns)))
        return s.rows.select(F.lit(no).alias("section_no"), F.lit(s.name).alias("section"), s.number.cast("double").alias("number"),
                             s.text.cast("string").alias("text"), fields.alias("cells"))

    rows = reduce(DataFrame.unionByName, (cells(no, s) for no, s in enumerate(sections, start=1)))
    ranked = global_row_number(rows, [F.col(c) for c in ("section_no", "number", "text")])
    starts = ranked.groupBy("section_no").agg(F.min("rank").alias("start"))
    return (ranked.join(F.broadcast(starts), "section_no")
            .select("section_no", "section", (F.col("rank") - F.col("start") + 1).alias("row_no"), F.inline("cells"))
            .orderBy("section_no", "row_no", "at").drop("at"))


def report_sections(issues: DataFrame, customers: DataFrame, transactions: DataFrame) -> list[Section]:
    """Quality findings, the analytical queries and the computed findings, in report order."""
    alike = F.lit(0)
    return [
        Section("quality_issues", issues, F.col("seq"), F.col("check_name")),
        Section("churn_by_plan", A.churn_by_plan(customers), -F.col("churn_rate_pct"), F.col("plan")),
        Section("churn_by_age_group", A.churn_by_age_group(customers), alike, F.col("age_group")),
        Section("spend_by_churn_status", A.spend_by_churn_status(customers, transactions), alike, F.col("is_churned")),
        Section("monthly_trend", A.monthly_trend(transactions), alike, F.col("txn_month")),
        Section("revenue_by_city", A.revenue_by_city(customers, transactions), -F.col("total_revenue"), F.col("city")),
        Section("highest_churn_segments", A.highest_churn_segments(customers), (F.col("dimension") != "plan").cast("int"), F.col("dimension")),
        Section("churned_share_by_month", A.churned_share_by_month(customers, transactions), alike, F.col("txn_month")),
        Section("churn_by_frequency", A.churn_by_frequency(customers, transactions), alike, F.col("band")),
    ]


def output(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> VersionedTable:
    """The place of one of the job's own outputs for a data folder."""
    return VersionedTable(spark, f"{job_folder(spark, 'churn_report', data_dir)}/{name}", schema)


def run_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the whole job over a data folder and returns (metric, n_rows).

    Stores the findings, clean accounts and payments, the report and the summary."""
    customers_raw, transactions_raw = read_raw(spark, data_dir, "customers_raw"), read_raw(spark, data_dir, "transactions_raw")
    issues = output(spark, data_dir, "quality_issues", ISSUES).write(quality.quality_issues(customers_raw, transactions_raw))
    customers, transactions = clean_customers(spark, data_dir), clean_transactions(spark, data_dir)

    start = staging.mark()
    output(spark, data_dir, "report", REPORT).write(report_table(report_sections(issues, customers, transactions)))
    staging.release(spark, start)

    raw = transactions_raw.agg(F.count(F.lit(1)).alias("raw_rows"),
                               F.count_distinct("transaction_id").alias("keys"))
    clean_t = transactions.agg(F.count(F.lit(1)).alias("clean_transactions"))
    clean_c = customers.agg(F.count(F.lit(1)).alias("clean_customers"))
    summary = (raw.crossJoin(clean_t).crossJoin(clean_c)
               .select((F.col("raw_rows") - F.col("keys")).alias("duplicates_removed"),
                       (F.col("keys") - F.col("clean_transactions")).alias("outliers_removed"),
                       F.col("clean_customers"), F.col("clean_transactions"))
               .unpivot([], ["duplicates_removed", "outliers_removed", "clean_customers", "clean_transactions"], "metric", "n_rows"))
    return output(spark, data_dir, "summary", SUMMARY).write(summary)
