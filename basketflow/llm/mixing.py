"""Mixing sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
PLAIN_WORD = r"(?<![^\x20\x09-\x0D])\p{L}++[.,;:!?]?(?![^\x20\x09-\x0D])"
BLOCK_ROWS = 20_000
ROUNDS = 3             # passes that fill a source's sample


def word_quality(text: Column) -> Column:
    """A quality weight from 0 to 1: the share of words that are letters with at most one mark after them."""
    return (F.regexp_count(text, F.lit(PLAIN_WORD)) + 1) / (F.regexp_count(text, F.lit(WORD)) + 1)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Words to take from each source: columns source, source_size and target.

    The sources, in order of code point with null last, get ``weights`` in turn and divide ``share``
    times all words by them. No source gives more than ``most_epochs`` times its size; what it can't
    give is divided among the others in the same way.
    """
    in_turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("turn") % len(weights)).cast("int") + 1)
    every = Window.partitionBy(F.lit(0))
    by_ratio = every.orderBy(F.col("most") / F.col("weight"), "turn")
    # Sources are few. With the fullest first, those before a source give all they can; the level
    # (words per weight) is the highest that any source finds left for itself and those after it.
    left = F.col("total") - F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (
        sizes.withColumn("turn", F.row_number().over(every.orderBy(F.asc_nulls_last("source"))) - 1)
        .withColumn("weight", in_turn.cast("double"))
        .withColumn("most", F.col("source_size") * float(most_epochs))
        .withColumn("total", F.sum("source_size").over(every) * float(share))
        .withColumn("level", left / F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("level", F.max("level").over(every))
        .select("source", "source_size", F.least("most", F.col("weight") * F.col("level")).alias("target"))
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_epochs: float = 2,
                quality: Column | None = None, seed: int = 42) -> DataFrame:
    """How often each row of ``docs`` (doc_id, text, source, any other columns) goes into the mix.

    A source's target buys complete epochs of it first. The rest is sampled: every document draws an
    exponential key with its quality as the rate (by default ``word_quality`` of its text), and
    documents are taken in order of their keys while they fit. A long one that does not is passed
    over, and shorter ones behind it fill the gap, in three passes; then the document whose size is nearest
    to the words still missing is added if that brings the source nearer to its target. Keys depend on doc_id and
    ``seed`` alone, so a rerun takes the same documents.

    A null text counts as empty and has size 0; null is a source of its own. Rows that repeat a
    doc_id and text are told apart by nothing but are counted each. An empty table gives an empty
    result.

    The order within a source is cut into blocks of about as many rows each, wherever its keys lie, so
    that no task sorts a whole source.

    Returns doc_id, size, source_size, target, copies and taken (words taken, repeats counted).
    """
    text = F.coalesce("text", F.lit(""))
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(2 ** 52)) + 1) / F.lit(2.0 ** 52 + 1)
    rows = stored(docs.select(
        "doc_id", F.col("source").alias("source"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        (-F.log(draw) / F.greatest(quality if quality is not None else word_quality(text), F.lit(1e-6))).alias("key")))
    # Stored before, because Spark also draws a sample of the rows to find where blocks should end.
    blocks = rows.count() // BLOCK_ROWS + 1
    rows = stored(rows.repartitionByRange(blocks, "source", "key").withColumn("block", F.spark_partition_id()))
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                                    weights, share, most_epochs))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int")
    state = (
        rows.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "source_size", "target")
        .withColumn("epochs", epochs)
        .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")).withColumn("fits", F.lit(False))
    )
    for _ in range(ROUNDS):
        state = stored(_fill(state))
    # Of the documents left, the one with the size nearest to the words still missing closes the gap.
    distance = F.abs(F.col("size") - F.col("gap"))
    closing = (_with_gaps(state).where(~F.col("fits")).where(distance < F.col("gap"))
               .groupBy("source").agg(F.min_by("doc_id", F.struct(distance, "key", "doc_id")).alias("closing_id"))
               .select("closing_id", F.lit(1).alias("closes")))
    return (
        state.join(closing, F.col("doc_id") == F.col("closing_id"), "left")
        .withColumn("copies", F.col("epochs") + F.greatest(F.col("fits").cast("int"), F.coalesce("closes", F.lit(0))))
        .select("doc_id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def _with_gaps(state: DataFrame) -> DataFrame:
    """``state`` with ``gap``: the words that each source's sample still lacks."""
    gaps = state.groupBy("source").agg(
        (F.max("rest") - F.coalesce(F.sum(F.when(F.col("fits"), F.col("size"))), F.lit(0))).alias("gap"))
    return state.alias("s").join(gaps.alias("g"), F.expr("s.source <=> g.source")).select("s.*", "gap")


def _fill(state: DataFrame) -> DataFrame:
    """One pass in order of the keys over the documents that are no longer than their source's gap.

    Taken are those before the gap is full. A next pass can go on behind a document that was too long.
    """
    may_fit = ~F.col("fits") & (F.col("gap") > 0) & (F.col("size") <= F.col("gap"))
    rows = _with_gaps(state).withColumn("own", F.when(may_fit, F.col("size")))
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy("source", "block").agg(F.sum("own").alias("own"))
              .select("source", "block", F.coalesce(F.sum("own").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("source", "block").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("up_to", F.sum("own").over(within)).alias("r")
    return (
        rows.join(before.alias("b"), F.expr("r.source <=> b.source AND r.block = b.block"))
        .withColumn("fits", F.col("fits") | F.coalesce(F.col("own").isNotNull() & (F.col("before") + F.col("up_to") <= F.col("gap")), F.lit(False)))
        .select(*[f"r.{c}" if c != "fits" else c for c in state.columns])
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs`` with all their columns, each as often as it is taken.

    The column ``copy`` numbers a document's repeats from 1 and replaces one of that name. Options are those of ``mix_sources``.
    Rows without a doc_id can't be found again and are left out.
    """
    taken = mix_sources(docs, **options).where("copies > 0").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # The input's columns stay in a struct of their own until the end, so no name can clash.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"]).alias("row"))
    return rows.join(taken, F.col("row.doc_id") == F.col("doc_id")).select(
        "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy")).select("row.*", "copy")
