"""Operators that return the documents themselves: columns and values stay, whatever the columns are called.

All texts, addresses and numbers are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from basketflow.llm import line_dedup, lm_scores, mixing, personal_data

NAMES = ["run_id", "runs", "found_runs", "text_hash", "spans", "span_id", "copies", "taken_id", "row", "source_size", "removed"]


@pytest.fixture(scope="module")
def docs(spark):
    passage = "\n".join(" ".join(f"w{line}x{i}" for i in range(12)) for line in range(6))
    rows = [(1, passage + "\nown words here", "a"), (2, "before\n" + passage, "a"), (3, "write to me@mail.example or +44 20 7946 0000 now", "b"),
            (4, None, "b"), (5, "\n".join(["ten words on every line of this text and more"] * 12), None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    return df.select("*", *[F.concat(F.lit(name), F.col("doc_id").cast("string")).alias(name) for name in NAMES])


def check_others(found, docs):
    assert found.columns[:len(docs.columns)] == docs.columns
    rows = found.collect()
    assert all(r[name] == f"{name}{r.doc_id}" for r in rows for name in NAMES)
    return {r.doc_id: r for r in rows}


def test_repeated_lines_go_and_first_copies_stay_whole(docs):
    found = check_others(line_dedup.remove_repeated_lines(docs), docs)
    before = {r.doc_id: r.text for r in docs.collect()}
    assert found[1].text == before[1] and found[2].text == "before" and found[4].text is None
    # Five lines make the first passage of 50 words; the seven after them repeat it.
    assert found[5].text == "\n".join(before[5].split("\n")[:5]) and [tuple(r) for r in found[5].removed_runs] == [(5, 11)]


def test_masked_spans(docs):
    found = check_others(personal_data.redacted(docs), docs)
    assert found[3].text == f"write to {'*' * 15} or {'*' * 16} now" and found[4].text is None


def test_mixed_rows(docs):
    found = mixing.mixed_documents(docs, weights=(1,), share=1.0)
    assert found.columns == [*docs.columns, "copy"]
    check_others(found, docs)


def test_equal_texts_score_alike_whatever_their_id(spark):
    rows = [(1, "the cat sat"), (None, "the cat sat"), (2, "the dog ran off"), (2, "the cat sat"), (3, "zebra quagga okapi"), (None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {}
    for row in lm_scores.lm_scores(df, F.col("doc_id") < 3).collect():
        scores.setdefault((row.n_tokens, round(row.base_score, 9), round(row.score, 9)), []).append(row.doc_id)
    assert sorted(map(len, scores.values())) == [1, 1, 1, 3]
