"""Preparing a training corpus from a table of documents, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``run`` writes every stage's
result to the cluster's shared folder and reads it again for the next one, so a lost executor costs
one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from basketflow.llm import decontamination, line_dedup, mixing, near_dedup, quality
from basketflow.llm.scratch import checkpoint_folder
from basketflow.session import configure, pass_texts_in_small_batches


def _prepared(spark: SparkSession) -> SparkSession:
    """The session with the settings that every stage relies on."""
    return pass_texts_in_small_batches(configure(spark))


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the compression classifier doesn't reject, each judged by its own text."""
    labels = _prepared(spark).read.parquet(f"{tables_dir}/labels.parquet")
    return quality.good_texts(docs, quality.learn_quality(docs, labels))


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that stood in an earlier one; n_chars follows the text."""
    found = line_dedup.remove_repeated_lines(docs).drop("removed_runs")
    if "n_chars" in docs.columns:
        found = found.selectExpr(*[f"CAST(char_length(text) AS LONG) AS {c}" if c == "n_chars" else f"`{c}`" for c in docs.columns])
    return found


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _prepared(spark)
    kept = near_dedup.near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    benchmark = _prepared(spark).read.parquet(f"{tables_dir}/benchmark.parquet")
    leaked = decontamination.benchmark_leaks(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The final mix: documents as often as their source's target asks for, numbered by ``copy``."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", remove_repeated_passages),
    ("near dedup", keep_one_of_similar),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents`` in ``tables_dir``; returns the stored mix."""
    folder = f"{checkpoint_folder(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = _prepared(spark).read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
