"""Reading raw tables under declared schemas, and answering SQL.

Raw input is Parquet.  It is read with the declared schema (no inference,
so column pruning and filter pushdown reach the scan), after checking the
file's own schema: a missing column or an incompatible type fails the job
instead of silently turning into nulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnlens.schemas import RAW_TABLES
from churnlens.session import table_path

# Stored types that may be read under a wider declared type without loss.
_WIDENINGS = {
    (T.IntegerType(), T.LongType()),
    (T.ShortType(), T.IntegerType()),
    (T.ShortType(), T.LongType()),
    (T.ByteType(), T.IntegerType()),
    (T.ByteType(), T.LongType()),
    (T.FloatType(), T.DoubleType()),
}


class SchemaMismatch(ValueError):
    """The delivered table does not fit the declared schema."""


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise SchemaMismatch when a declared column is absent or mistyped."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
            continue
        got = found[field.name]
        if got != field.dataType and (got, field.dataType) not in _WIDENINGS:
            problems.append(
                f"column {field.name} is {got.simpleString()}, "
                f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def read_parquet(spark: SparkSession, path: str, schema: T.StructType,
                 name: str = "table") -> DataFrame:
    """Read Parquet under a declared schema after validating the footer schema
    (Spark opens one file for that, however many there are)."""
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the raw tables (customers_raw, transactions_raw,
    customer_updates) from a data folder under its declared schema."""
    return read_parquet(spark, table_path(data_dir, name), RAW_TABLES[name], name)


def sql_query(spark: SparkSession, statement: str) -> DataFrame:
    """The rows of a SELECT given as text.

    The statement is read as part of a query, so that one which would change
    something doesn't parse."""
    return spark.sql(f"SELECT * FROM (\n{statement.strip().rstrip(';')}\n)")
