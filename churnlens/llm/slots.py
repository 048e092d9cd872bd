"""Sets of hashed keys as bits, small enough to be sent to every task.

Finding the keys needs a shuffle, but what comes back is a bit per slot of a table
with 16 times as many slots as keys, up to 128 MB.  Different keys may share a slot:
callers must stay right if a key counts as held that isn't.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators.staging import share, shuffles_freed, stage

#: Slots of a table are two to the power of this, at least and at most.
FEWEST, MOST = 10, 30


class KeySet:
    """A table of bits; every executor gets it once, and ``staging.release`` takes it back."""

    def __init__(self, spark: SparkSession, words: np.ndarray, values: np.ndarray, bits: int) -> None:
        table = np.zeros(1 << (bits - 6), np.int64)
        table[words] = values
        self.empty, self._bits, self._sent = not table.any(), bits, share(spark, table.view(np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key's slot is set."""
        slot = keys.view(np.uint64) >> np.uint64(64 - self._bits)
        return (self._sent.value[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _bits(count: int) -> int:
    return min(max((16 * count).bit_length(), FEWEST), MOST)


def _bit(bits: int) -> tuple[Column, Column]:
    slot = F.shiftrightunsigned("key", 64 - bits)
    return F.shiftright(slot, 6).cast("int").alias("word"), F.call_function(
        "shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int"))


def repeated(keys: DataFrame, frequent: int) -> tuple[KeySet, KeySet]:
    """The keys that occur at least twice, and more than ``frequent`` times, in the column ``key``."""
    spark = keys.sparkSession
    counted = stage(keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_keys")
    bits = _bits(counted.count())
    word, bit = _bit(bits)
    often = F.when(F.col("n") > frequent, bit).otherwise(F.lit(0).cast("long"))
    with shuffles_freed(spark):
        rows = counted.groupBy(word).agg(F.bit_or(bit).alias("twice"), F.bit_or(often).alias("often")).toArrow()
    words = rows["word"].to_numpy()
    return KeySet(spark, words, rows["twice"].to_numpy(), bits), KeySet(spark, words, rows["often"].to_numpy(), bits)


def present(keys: DataFrame) -> KeySet:
    """The keys that occur at all."""
    keys = stage(keys.select("key").distinct(), "present_keys")
    bits = _bits(keys.count())
    word, bit = _bit(bits)
    with shuffles_freed(keys.sparkSession):
        rows = keys.groupBy(word).agg(F.bit_or(bit).alias("any")).toArrow()
    return KeySet(keys.sparkSession, rows["word"].to_numpy(), rows["any"].to_numpy(), bits)
