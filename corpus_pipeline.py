"""Turns raw documents into a training mix, stage by stage.

Each stage takes the documents that the one before kept, decides on all of
them and returns what stays.  Stages are stored and read again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import decontamination, jaccard_join, quality_rules, source_mixing, substring_dedup
from churnlens.llm.text import number_rows, read_table
from churnlens.operators.staging import stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    return quality_rules.keep_good(docs, quality_rules.fit_rules(docs, read_table(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document of least doc_id of each group of near copies (the first row, if a doc_id is null or repeated)."""
    rows = number_rows(docs)
    groups = jaccard_join.similar_groups(rows.select(F.col("number").alias("doc_id"), "row.text"), size=5, percent=80)
    return rows.join(groups.where("component_id < doc_id").select(F.col("doc_id").alias("number")), "number", "left_anti").select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has; a document without such passages keeps its layout.

    Documents of which nothing is left go.
    """
    found = substring_dedup.remove_repeats(docs.withColumn("original", F.col("text")))
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("row.original"))
    cut = found.where("n_removed = 0 or n_removed < n_words").withColumn("text", text)
    return cut.select(*(F.length("text").cast(docs.schema[c].dataType).alias(c) if c == "n_chars" else
                        "text" if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents in which a benchmark passage occurs."""
    return decontamination.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``copies``, how often the mix takes a document; documents that it doesn't take go."""
    # Ids may be null or repeat, so each row gets a number, stored with it to stay the same.
    rows = stage(docs.select(F.struct(*docs.columns).alias("row"), F.monotonically_increasing_id().alias("row_key")), "numbered")
    mixed = source_mixing.mix(rows.select("row_key", "row.doc_id", "row.source", "row.text"), row_key="row_key")
    return rows.join(mixed.where("copies > 0").select("row_key", "copies"), "row_key").select("row.*", "copies")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
