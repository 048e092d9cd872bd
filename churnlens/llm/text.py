"""Words, hashes and Arrow plumbing shared by the text operators.

A word is a maximal run of bytes other than the ASCII white space characters
(tab to carriage return, and space).  ``bytes.split`` cuts exactly there, so
all operators work on the UTF-8 bytes of a text and never decode it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.staging import stage

WHITE_SPACE = b"\t\n\x0b\x0c\r "
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)
#: Bytes of rows that Spark sends to a Python worker at once, about.
BATCH_BYTES = 8 << 20
_MOST_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def number_rows(documents: DataFrame) -> DataFrame:
    """The documents as ``row`` with a ``number`` that no other row has.

    That is the doc_id.  If one is null or repeated, all rows are numbered as they
    are stored, so that documents that share an id are never taken for one."""
    number, row = F.col("doc_id").cast("long"), F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("row")
    if documents.groupBy(number.alias("id")).count().where("id is null or count > 1").isEmpty():
        return documents.select(number.alias("number"), row)
    return stage(documents.select(F.monotonically_increasing_id().alias("number"), row), "numbered")


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return hashes[:0]
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out ^= hashes[i : i + count]
        out *= _MULTIPLIER
        out ^= out >> _SHIFT
    return out


def covered(starts: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that lie in any marked window of ``size`` words; ``starts`` has a flag per window."""
    edges = np.zeros(len(starts) + size, np.int32)
    edges[: len(starts)] += starts
    edges[size:] -= starts
    return np.cumsum(edges)[:-1] > 0


def binary_column(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A text column's values as UTF-8 bytes."""
    return batch.column(batch.schema.get_field_index(name)).cast(pa.large_binary()).to_pylist()


def column(batch: pa.RecordBatch, name: str) -> pa.Array:
    return batch.column(batch.schema.get_field_index(name))


def _bound_batches(spark: SparkSession) -> None:
    """Limits Arrow batches by size, unless the session has a limit of its own.

    Left to itself, Spark sends 10,000 rows at once.  Texts make that tens of
    megabytes, held several times over by each task and its workers.
    """
    if spark.conf.get(_MOST_BYTES, None) is None:
        spark.conf.set(_MOST_BYTES, BATCH_BYTES)


def map_batches(df: DataFrame, rows: Callable[[pa.RecordBatch], dict[str, Iterable] | None], schema: str,
                pieces: int = 2000) -> DataFrame:
    """Applies ``rows`` to Arrow batches of at most ``pieces`` rows; it returns columns by name.

    Small pieces bound a worker's memory whatever batch size the session sets.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    struct = StructType.fromDDL(schema)
    _bound_batches(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = to_arrow_schema(struct)
        for batch in batches:
            for at in range(0, batch.num_rows, pieces):
                out = rows(batch.slice(at, pieces))
                if out is not None:
                    yield pa.RecordBatch.from_arrays(
                        [x.cast(f.type) if isinstance(x := out[f.name], (pa.Array, pa.ChunkedArray)) else pa.array(x, f.type)
                         for f in arrow], schema=arrow)

    return df.mapInArrow(run, struct)


def filter_batches(df: DataFrame, keep: Callable[[pa.RecordBatch], np.ndarray], pieces: int = 2000) -> DataFrame:
    """The rows that ``keep`` marks, with all their columns and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, pieces):
                piece = batch.slice(at, pieces)
                yield piece.filter(pa.array(keep(piece), pa.bool_()))

    _bound_batches(df.sparkSession)
    return df.mapInArrow(run, df.schema)
