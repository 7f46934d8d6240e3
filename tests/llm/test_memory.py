"""How much memory tasks take for texts, on texts made up for the tests."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from basketflow.llm.words import text_chunks, word_hashes

MB = 1 << 20


def test_hashing_takes_no_more_memory_for_more_texts():
    texts = pa.array(["some words of a text " * 50] * 8000)
    tracemalloc.start()
    words = sum(len(word_hashes(data, offsets)[0]) for _, data, offsets in text_chunks(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 8000 * 250 and peak < 40 * MB


def test_stages_get_texts_in_small_batches(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    few = spark.range(3).selectExpr("id AS doc_id", "concat('a text of its own ', id) AS text")
    few.selectExpr("doc_id AS item_id", "'what does this item ask for' AS text").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.remove_benchmark_leaks(spark, few, str(tmp_path)).count() == 3
    docs = spark.range(0, 3000, 1, 1).select(F.repeat(F.concat("id", F.lit(" word ")), 1000).alias("text"))
    rows, largest = docs.mapInArrow(sizes, "n long, size long").agg(F.sum("n"), F.max("size")).first()
    assert rows == 3000 and largest < 10 * MB
