"""The corpus operators over a folder of tables, with production parameters.

Each query reads whole tables from ``tables_dir`` (``documents.parquet`` and what else it names)
and returns its operator's result for every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import (clustering, decontamination, exact_dedup, line_dedup, lm_scores, mixing, near_dedup,
                            personal_data, quality, token_counts, toxicity, vector_dedup)
from basketflow.llm.scratch import stored
from basketflow.session import configure


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's share of the corpus, fixed by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out of learning."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    model = quality.learn_quality(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return quality.quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the exact formats, and all spans."""
    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    exact = "filter(spans, s -> s.exact)"
    return personal_data.personal_spans(_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *[F.expr(f"CAST(size(filter({exact}, s -> s.kind = '{kind}')) AS LONG)").alias(f"n_{kind}")
          for kind in personal_data.EXACT],
        F.sha2(F.expr(listed(exact)), 256).alias("base_sha256"), F.expr(listed("spans")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, and where."""
    return decontamination.benchmark_leaks(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of one and a half corpora takes."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken")


def token_counts_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    return token_counts.token_counts(_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages that stood earlier in the corpus."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "text", "removed_runs")


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    held_out = _fold(5) == 1
    return lm_scores.lm_scores(_table(spark, tables_dir, "documents"), ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity and toxic passages of every document; a fifth of the labels is held out."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(5) == 0
    model = toxicity.learn_toxicity(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "passages")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every usable vector, how tight the clusters are, and a digest of their centres."""
    points = clustering.whole_vectors(_table(spark, tables_dir, "embeddings"))
    centroids = clustering.learn_centroids(points)
    found = stored(clustering.assign(points, centroids))
    clusters = spark.createDataFrame(
        [(number, ",".join(map(str, centre))) for number, centre in enumerate(centroids)], "cluster int, centre string")
    # One row per centroid: small enough to broadcast whatever the number of vectors.
    sizes = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).select(
        "*", F.expr("sum(cluster_inertia) OVER ()").alias("inertia"))
    return found.join(F.broadcast(sizes.join(clusters, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("centre", 256).alias("centroid_sha256"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return vector_dedup.similar_vectors(_table(spark, tables_dir, "embeddings"))
