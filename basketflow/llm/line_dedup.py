"""Removing passages that repeat across or within texts, line by line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketflow.llm.scratch import stored

WORD = r"[^\x20\x09-\x0D]+"
LEAST_WORDS = 50


def repeated_runs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines in ``docs`` (doc_id, text) that stood earlier in the corpus.

    A window is a shortest run of lines with ``least_words`` words or more that ends or begins at a
    line. The line with the smallest hash in it is its fingerprint (winnowing), so two copies of a
    run that holds a window always share a fingerprint. Windows whose fingerprint occurs in one
    place only are done; the others meet by their whole content, and all but the first in order of
    doc_id and line are repeats. Windows overlap, so together they extend each match both ways as
    far as the lines agree.

    Returns doc_id, text_hash and runs: an array of (first_line, last_line), counted from 0.
    """
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.split("text", "\n", -1)).alias("line", "content"))
        .select("doc_id", "text_hash", "line", F.xxhash64("content").alias("hash"),
                F.regexp_count("content", F.lit(WORD)).alias("words"))
        .where("words > 0").distinct()
    )
    text = Window.partitionBy("doc_id", "text_hash")
    up_to = text.orderBy("line").rowsBetween(Window.unboundedPreceding, 0)
    lines = (lines.withColumn("end", F.sum("words").over(up_to))
             .withColumn("total", F.sum("words").over(text)).where(F.col("total") >= least_words)
             .withColumn("start", F.col("end") - F.col("words")))

    def window(frame, complete: Column) -> Column:
        """The lines of a frame: its fingerprint, content and bounds; null where it is too short."""
        own = F.collect_list(F.struct("line", "hash")).over(frame)
        return F.when(complete, F.struct(
            F.min(F.struct("hash", "line")).over(frame).alias("fingerprint"),
            F.xxhash64(F.transform(own, lambda x: x["hash"])).alias("content"),
            F.min("line").over(frame).alias("first_line"), F.max("line").over(frame).alias("last_line")))

    backward = window(text.orderBy("end").rangeBetween(1 - least_words, 0), F.col("end") >= least_words)
    forward = window(text.orderBy("start").rangeBetween(0, least_words - 1),
                     F.col("total") - F.col("start") >= least_words)
    windows = stored(
        lines.withColumn("backward", backward).withColumn("forward", forward)
        .select("doc_id", "text_hash", F.explode(F.array("backward", "forward")).alias("w")).where("w IS NOT NULL")
        .select("doc_id", "text_hash", F.col("w.fingerprint.hash").alias("fingerprint"),
                F.xxhash64("doc_id", "text_hash", "w.fingerprint.line").alias("place"),
                "w.content", "w.first_line", "w.last_line"))

    shared = (windows.groupBy("fingerprint").agg(F.min("place").alias("a"), F.max("place").alias("b"))
              .where("a <> b").select("fingerprint"))
    likely = windows.join(shared, "fingerprint", "left_semi")
    # The first place of each content, in two steps of plain minima that combine before the shuffle.
    first_text = likely.groupBy("content").agg(F.min("doc_id").alias("first_id"))
    likely = likely.join(first_text, "content")
    first_place = (likely.where(F.col("doc_id") == F.col("first_id")).groupBy("content")
                   .agg(F.min("first_line").alias("from"), F.min("last_line").alias("to")))
    # In its own text a repeat counts from where the first copy ends, so that copy stays whole.
    begins = F.when(F.col("doc_id") == F.col("first_id"), F.greatest("first_line", F.col("to") + 1)).otherwise(F.col("first_line"))
    repeats = likely.join(first_place, "content").withColumn("first_line", begins).where("first_line <= last_line")

    by_line = text.orderBy("first_line", "last_line")
    reach = F.max("last_line").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    return (
        repeats.select("doc_id", "text_hash", "first_line", "last_line").distinct()
        .withColumn("new", F.coalesce(F.col("first_line") > reach + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("new").over(by_line.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("doc_id", "text_hash", "run")
        .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs"))
    )


def remove_repeated_lines(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (doc_id, text, any other columns) without passages that stood earlier in the corpus.

    Of every run of lines with ``least_words`` words or more that repeats, the first in order of
    doc_id and line stays; later ones are deleted from their texts. All rows stay, also those whose
    text is empty afterwards. Null and empty texts stay as they are, and so does a row without a
    doc_id. Rows that repeat both doc_id and text are treated alike, as one text. An empty table
    gives an empty result.

    Returns the columns of ``docs`` with the new ``text``, and last ``removed_runs``: an array of
    (first_line, last_line) of the old text, counted from 0; empty if nothing was deleted.
    """
    found = repeated_runs(docs.where("doc_id IS NOT NULL"), least_words)
    # The input's columns stay in a struct of their own until the end, so no name can clash.
    columns = [c for c in docs.columns if c != "removed_runs"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    rows = rows.join(found, (F.col("row.doc_id") == F.col("doc_id")) & (F.xxhash64("row.text") == F.col("text_hash")), "left")
    kept = F.filter(F.split("row.text", "\n", -1), lambda line, i: ~F.exists(
        "runs", lambda run: (i >= run["first_line"]) & (i <= run["last_line"])))
    text = F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    none = F.array().cast("array<struct<first_line: int, last_line: int>>")
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in columns],
                       F.coalesce("runs", none).alias("removed_runs"))
