"""Every corpus operator on odd rows: nulls, empty and long texts, ties, repeats, clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow.llm import (decontamination, exact_dedup, line_dedup, lm_scores, mixing, near_dedup, personal_data,
                            quality, token_counts, toxicity)

LONG = " ".join(f"word{i % 977}" for i in range(60_000))
TEXTS = [None, "", "   \n\t", "one", "one two three four five six", "ONE two three four five six", LONG, LONG + " end",
         "x" * 50_000, "9" * 20_000, "a\x00b ퟿ 😀 é"]
# Names that the operators use for columns of their own.
CLASHES = ["score", "size", "key", "copies", "runs", "spans", "shingles", "target", "component", "digest", "n", "row"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, text, None if i % 3 else "web") for i, text in enumerate(TEXTS)] + [(4, TEXTS[4], "web"), (None, "one", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return docs.select("*", *[F.lit("x").alias(c) for c in CLASHES])


def operators(spark):
    labels = spark.createDataFrame([(3, 1, 0), (4, 0, 1), (5, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, TEXTS[4]), (2, None), (3, "")], "item_id long, text string")
    return {
        "quality": lambda docs: quality.quality_scores(docs, quality.learn_quality(docs, labels)),
        "toxicity": lambda docs: toxicity.toxicity_scores(docs, toxicity.learn_toxicity(docs, labels)),
        "tokens": token_counts.token_counts,
        "exact": exact_dedup.exact_duplicates,
        "near": near_dedup.near_duplicates,
        "lines": line_dedup.remove_repeated_lines,
        "mixing": mixing.mix_sources,
        "model": lambda docs: lm_scores.lm_scores(docs, F.coalesce(F.col("doc_id"), F.lit(0)) % 2 == 0),
        "personal": personal_data.personal_spans,
        "leaks": lambda docs: decontamination.benchmark_leaks(docs, items),
    }


@pytest.mark.parametrize("name", ["quality", "toxicity", "tokens", "exact", "near", "lines", "mixing", "model", "personal", "leaks"])
def test_odd_rows_and_empty_tables(spark, odd, name):
    operator = operators(spark)[name]
    found = operator(odd).collect()
    if name != "leaks":
        assert sorted((r.doc_id is None, r.doc_id) for r in found if r.doc_id is not None) == \
            sorted((False, i) for i in [*range(len(TEXTS)), 4])
        assert sum(r.doc_id is None for r in found) == 1
    assert operator(odd.where("false")).collect() == []
