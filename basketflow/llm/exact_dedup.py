"""Exact duplicates of whole texts, found by combining salted groups of equal content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, salts: int = 16) -> DataFrame:
    """For every row of ``docs`` (doc_id, text, any other columns), the copy of its text to keep.

    Two texts are equal when they are identical after deleting white space (space and the
    controls 0x09 to 0x0D). The longest original in code points stays, and of those the smallest
    doc_id. A null text counts as empty, and all empty texts are one group. A row without a doc_id
    stays only where no copy has one; rows that repeat a doc_id share its fate. An empty table
    gives an empty result.

    Equal texts meet in three steps: within each input partition (Spark's partial aggregation),
    then within one of ``salts`` parts of each digest, then over all parts. The grouping keys
    hold the whole normalised text beside its digest, so content decides at every step, and a
    group with a third of all rows reaches any one task as at most one row per part and length.

    Returns doc_id, keep_id, group_size, kept, text_sha256.
    """
    texts = docs.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"),
    ).select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"),
        F.regexp_replace("text", WHITE_SPACE, "").alias("content"),
    ).withColumn("digest", F.sha2("content", 256))

    parts = (
        texts.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("digest", "content", "salt", "n_chars")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    )
    content_key = [F.xxhash64("content").alias("content_hash"), F.length("content").alias("content_length")]
    winners = (
        parts.groupBy("digest", "content")
        .agg(F.min_by("doc_id", F.struct(F.isnull("doc_id"), -F.col("n_chars"), "doc_id")).alias("keep_id"),
             F.sum("copies").alias("group_size"))
        .select("digest", *content_key, "keep_id", "group_size")
    )
    return (
        texts.select("doc_id", "digest", *content_key)
        .join(winners, ["digest", "content_hash", "content_length"])
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                F.col("digest").alias("text_sha256"))
    )
