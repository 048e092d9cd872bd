"""Erasing accounts from the stored tables, as data protection asks.

The job keeps its own copies of the raw tables and the clean tables that SQL and
reports read.  All are made from the full input and then lose every row of the
erased accounts; values that cleaning imputed stay as they were.  The input files
are not touched, so a report that runs later cleans them again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.functions import expressions as X
from churnlens.operators import staging
from churnlens.operators.versioned import VersionedTable
from churnlens.plans import clean_tables
from churnlens.schemas import RAW_TABLES
from churnlens.session import job_folder
from churnlens.sources.tables import read_raw

# Churned accounts whose last subscription ended before this day are erased unless others are named.
KEPT_SINCE = "2023-01-01"
# Marks clean tables that lack accounts, so that reports don't take them for those of the full input.
ERASED = "erased"


def former_accounts(customers_raw: DataFrame, cancellations: DataFrame, kept_since: str = KEPT_SINCE) -> DataFrame:
    """customer_id of churned accounts whose latest cancellation is older than ``kept_since``; without one, an account stays."""
    left = (cancellations.groupBy("customer_id").agg(F.max(X.parse_date("ended_on")).alias("_left"))
            .where(F.col("_left") < F.lit(kept_since).cast("date")))
    return customers_raw.where("is_churned = 1").join(left, "customer_id", "left_semi").select("customer_id")


def _without(table: VersionedTable, rows: DataFrame, ids: DataFrame, made_from: str = "") -> tuple[int, int]:
    """Stores ``rows`` without the accounts in ``ids`` as the table's only version; returns the rows before and after."""
    stored = table.write(rows.join(ids, "customer_id", "left_anti").select(*table.schema.names), made_from=made_from)
    counts = rows.count(), stored.count()
    table.clear_older()
    return counts


def erase_accounts(spark: SparkSession, data_dir: str, customer_ids: DataFrame | None = None) -> DataFrame:
    """Stores all tables without the given accounts and reports the rows of each: before, erased and after.

    ``customer_ids`` has a column customer_id; ids compare exactly, null and repeated
    ones change nothing.  By default the ``former_accounts`` go.  No earlier version of
    these tables is left, so results that still read one fail."""
    raw = {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    start = staging.mark()
    ids = former_accounts(raw["customers_raw"], raw["cancellations"]) if customer_ids is None else customer_ids.select("customer_id")
    ids = staging.stage(ids, "accounts_to_erase")
    counts = {name: _without(VersionedTable(spark, job_folder(spark, f"erased_{name}", data_dir), RAW_TABLES[name]), rows, ids)
              for name, rows in raw.items()}

    clean_tables.clean_tables(spark, data_dir)
    for name, table in (("customers", clean_tables.customers_table(spark, data_dir)),
                        ("transactions", clean_tables.transactions_table(spark, data_dir))):
        counts[name] = _without(table, table.read(), ids, ERASED)
        table.publish(name, clean_tables.COLUMNS[name])
    staging.release(spark, start)
    return spark.createDataFrame([(name, before, before - after, after) for name, (before, after) in counts.items()],
                                 "table_name string, rows_before long, rows_erased long, rows_after long")
