"""Corpus operators against plain versions of their definitions, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketflow.llm import (decontamination, exact_dedup, learning, line_dedup, lm_scores, mixing, near_dedup, personal_data,
                            quality, token_counts, toxicity)
from basketflow.llm.words import text_chunks, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(["ka", "lo", "mi", "ten", "ru", "s"], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    """Prose with exact copies, near copies of many degrees, and shared lines."""
    rng = random.Random(5)
    texts = [prose(rng, rng.randint(1, 120)) for _ in range(60)]
    base = prose(rng, 150).split()
    for i in range(80):
        own = list(base)
        for _ in range(i % 9):
            own[rng.randrange(len(own))] = "edit" + str(rng.randrange(99))
        texts.append(" ".join(own))
    texts += [texts[3], texts[3].replace(" ", "\n"), "\n".join([prose(rng, 5), texts[2], texts[0] + texts[1]])]
    shared = prose(rng, 30) + "\n" + prose(rng, 30)
    texts += [f"{prose(rng, 8)}\n{shared}\n{prose(rng, 9)}" for _ in range(5)]
    rows = [(i * 7 % 1000, text, f"s{i % 4}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4), {r[0]: r[1] for r in rows}


def shingles(text: str) -> set:
    words = WORD.findall(text.lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_match_all_pairs(corpus):
    docs, texts = corpus
    sets, group = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {i: new if g == old else g for i, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}


def test_large_buckets_are_compared_in_tiles(corpus, monkeypatch):
    docs, _ = corpus
    whole = sorted(near_dedup.near_duplicates(docs).collect())
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    monkeypatch.setattr(near_dedup, "GROUP_ROWS", 50)
    assert sorted(near_dedup.near_duplicates(docs).collect()) == whole


def test_exact_duplicates_match_grouping(corpus):
    docs, texts = corpus
    groups: dict[str, list] = {}
    for i, t in texts.items():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t), []).append((-len(t), i))
    expected = {i: (min(g)[1], len(g), min(g)[1] == i, hashlib.sha256(k.encode()).hexdigest())
                for k, g in groups.items() for _, i in g}
    assert {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs).collect()} == expected


def test_token_counts_match_the_tokenizer_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(3)
    texts = ["".join(rng.choices(list(" \n\t ab'st09.!é\x85\x1c") + ["<|endoftext|>", "aaaa", "the"], k=rng.randint(0, 60)))
             for _ in range(3000)] + ["a" * 3000, " " * 999 + "x"]
    expected = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert token_counts.TokenCounter(path).count(texts) == expected


def test_repeated_passages_leave_their_first_place(spark):
    rng = random.Random(8)
    a, b, short = prose(rng, 60), prose(rng, 30) + "\n\n" + prose(rng, 30), prose(rng, 49)
    texts = [f"start\n{a}\nmid\n{b}", f"{b}\nnew", f"{short}\nx y", f"{short}\nz", f"new line\n{a}", a]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found == {0: texts[0], 1: "new", 2: texts[2], 3: texts[3], 4: "new line", 5: ""}


def test_mix_reaches_targets(corpus):
    docs, texts = corpus
    rows = mixing.mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t)) for i, t in texts.items()}
    total = sum(r.size for r in rows)
    targets = {r.source: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 2 * own[0].source_size and all(r.taken <= 2 * r.size for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 0.02 * target
    assert sorted(rows) == sorted(mixing.mix_sources(docs.repartition(2)).join(docs.select("doc_id", "source"), "doc_id").collect())


def test_word_scores_match_counting_and_chances_sum_to_one(corpus):
    docs, texts = corpus
    words = {i: [*WORD.findall(t.lower()), "\n"] for i, t in texts.items()}
    counts = Counter(w for i, own in words.items() if i % 3 for w in own)
    total = sum(counts.values())
    for r in lm_scores.lm_scores(docs, F.col("doc_id") % 3 != 0).collect():
        own = words[r.doc_id]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    own = [lm_scores.letter_runs(*lm_scores.letters(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())])))[0]
           for t in texts.values()]
    every, n = np.unique(np.concatenate(own), return_counts=True)
    pairs, of = np.unique(every & np.uint64(0xFFFF), return_inverse=True)
    tree = lm_scores.grow_tree(every, n, lm_scores.tree_top(pairs, np.bincount(of, n)))
    found = {r.key: r.chance for r in lm_scores.letter_chances(docs, F.lit(True)).collect()}
    assert found == pytest.approx(dict(zip(every.view(np.int64).tolist(), np.log10(tree.chances(every)).tolist())))
    runs = lm_scores.letter_runs(*lm_scores.letters(np.frombuffer(b"ka lomi xyz", np.uint8), np.array([0, 11])))[0]
    for run in runs:
        assert tree.chances((run & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)).sum() == pytest.approx(1)


class PlainWordTree:
    """The word model by its definition, from dictionaries."""

    def __init__(self, texts, share):
        self.runs = Counter(tuple(t[max(i - n, 0):i + 1]) for t in texts for i in range(1, len(t)) for n in range(3) if n <= i)
        self.total = sum(len(t) - 1 for t in texts)
        self.least = max(self.total * share, 2)
        self.unseen = (sum(n == 1 for run, n in self.runs.items() if len(run) == 1) + 1) / (self.total + 2)

    def chance(self, context, word, spelt):
        if not context:
            count = self.runs[word,]
            return (1 - self.unseen) * count / self.total if count else self.unseen * spelt
        shorter = self.chance(context[1:], word, spelt)
        following = {run[-1]: n for run, n in self.runs.items() if run[:-1] == context and n >= self.least}
        if not following:
            return shorter
        seen, kinds = self.runs[context], len(following)
        others = seen - sum(following.values())
        back = (kinds + others) / (seen + kinds)
        before = {w: self.chance(context[1:], w, 0) for w in following}
        own = {w: n / (seen + kinds) + back * before[w] for w, n in following.items()}
        gain = sum(n * np.log(own[w] / before[w]) for w, n in following.items()) + others * np.log(back)
        return shorter if gain <= kinds * np.log(seen + 1) / 2 else own.get(word, back * shorter)


@pytest.mark.parametrize("share", [lm_scores.FREQUENT_SHARE, 2.0 ** -5])
def test_score_is_the_probability_of_the_text(spark, monkeypatch, share):
    texts = ["ka lo mi ka lo ti", "ka lo mi su ka lo mi", "", "mi ka lo MI", "su su ka lo mi ra", "ti ka lo mi ka",
             "ka lo mi zu", "lo ka po po", None, "ti ka lo mi"] * 3 + ["ba"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    training = F.pmod("doc_id", F.lit(10)) < 6
    monkeypatch.setattr(lm_scores, "FREQUENT_SHARE", share)
    words = [("\n", *(t or "").lower().split(), "\n") for t in texts]
    plain = PlainWordTree([w for i, w in enumerate(words) if i % 10 < 6], share)
    vocabulary = lm_scores.vocabulary(docs, training)
    spelt = {r.text: 10 ** r.spelt for r in vocabulary.join(lm_scores.spellings(vocabulary), "key").collect()}
    assert set(spelt) == {"zu", "po"} and sum(spelt.values()) < 1
    for row in lm_scores.lm_scores(docs, training).collect():
        own = words[row.doc_id]
        expected = sum(np.log10(plain.chance(own[max(i - 2, 0):i], own[i], spelt.get(own[i], 0))) for i in range(1, len(own)))
        assert row.score == pytest.approx(expected)
    known = [run[0] for run in plain.runs if len(run) == 1]
    for context in [(), *(run for run in plain.runs if len(run) < 3 and run[-1] != "\n")]:
        assert sum(plain.chance(context, w, 0) for w in known) + plain.chance(context, "unseen", 1) <= 1 + 1e-9
    with_context, without = plain.chance(("ka", "lo"), "mi", 0), plain.chance((), "mi", 0)
    assert with_context > 2 * without


def test_rare_letter_runs_are_learnt_in_a_large_corpus(spark):
    texts = ["ka lo mi " * 40_000] * 8 + ["ka zyxwv lo " * 2]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    run = int.from_bytes(b"vwxyz", "little")  # the last letter first
    chances = {r.key: r.chance for r in lm_scores.letter_chances(docs, F.lit(True)).collect()}
    assert chances[run] > np.log10(0.4)


def test_exact_formats_of_personal_data(spark):
    # All made up for the test.
    texts = ["mail a.b@c.example.org, a@b.cc_x@d.ee!", "hosts 1.2.3.4.5.6.7.8 0255.1.1.1 256.1.1.1",
             "card 4111 1111 1111 1111, not 4111 1111 1111 1112", "😀 +49 (0) 123456789. +1 22"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans if s.exact]
             for r in personal_data.personal_spans(docs).collect()}
    assert found == {
        0: [("email", "a.b@c.example.org"), ("email", "a@b.cc"), ("email", "_x@d.ee")],
        1: [("ip", "1.2.3.4"), ("ip", "5.6.7.8"), ("ip", "0255.1.1.1")],
        2: [("card", "4111 1111 1111 1111")], 3: [("phone", "+49 (0) 123456789")]}
    assert personal_data.redacted(docs).where("doc_id = 3").first().text == "😀 " + "*" * 17 + ". +1 22"


def test_every_candidate_teaches_what_personal_data_looks_like(spark):
    # Made up for the test: only the last few candidates by hash are known personal data.
    spans = spark.range(30_000).select(F.col("id").alias("row"), F.lit(5).alias("kind"), F.lit(0).cast("long").alias("start"),
                                       F.lit(9).cast("long").alias("end"))
    late = [r.row for r in spans.orderBy(F.desc(F.xxhash64("row", "kind", "start"))).limit(40).collect()]
    alike, known = F.col("row").isin(late), F.col("row").isin(late[:30])
    candidates = spans.select("*", known.alias("known"), *[
        (alike if name == "plus" else F.lit(False)).cast("double").alias(name) for name in personal_data.FEATURES])
    assert {r.row for r in personal_data._choose(candidates).collect()} == set(late[30:])


def test_reworded_items_are_found(spark):
    rng = random.Random(9)
    items = [prose(rng, 40) for _ in range(20)]
    reworded = items[0].split()
    reworded[5], reworded[20] = "another", "changed"
    texts = [prose(rng, 200) for _ in range(60)]
    texts[7] += " " + " ".join(reworded) + " " + prose(rng, 50)
    texts[9] = items[3]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {(7, 0), (9, 3)}


def test_words_of_every_text_have_a_place_in_the_latent_space(spark):
    docs = spark.range(12_000).selectExpr("id AS doc_id", "concat('word', id, ' and some others') AS text")
    weights = decontamination.term_weights(docs)
    words = word_hashes(*next(text_chunks(docs.select("text").toArrow()["text"]))[1:])[0]
    assert decontamination.latent_terms(docs, weights)[decontamination._terms(words)].any(axis=1).all()


def test_items_with_two_thirds_of_their_words_are_found(spark):
    rng = random.Random(12)
    items = [prose(rng, rng.randint(15, 60)) for _ in range(120)]
    texts = []
    for i, item in enumerate(items):
        words = [f"other{rng.randrange(999)}" if n % 3 == i % 3 else word for n, word in enumerate(item.split())]
        texts.append(" ".join([prose(rng, 30 + i % 4), *words, prose(rng, 30)]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.by_latent for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    kept = {i: sum(word in texts[i].split()[30 + i % 4:-30] for word in item.split()) / len(item.split()) for i, item in enumerate(items)}
    assert min(kept.values()) >= 0.6 and found.keys() >= {(i, i) for i in kept}
    assert np.mean([found[i, i] for i in kept]) >= 0.9  # the latent search alone


def test_items_of_common_words_are_found_beside_others(spark):
    rng = random.Random(14)
    common = prose(rng, 300).split()[:24]
    texts = [" ".join(rng.sample(common, 24) + prose(rng, 20).split()) for _ in range(40)]
    item = " ".join(rng.sample(common, 20))
    texts[5] += " " + item
    rare = [" ".join(f"rare{i}x{n}" for n in range(30)) for i in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate([item, *rare])), "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [(5, 0)]


def test_leaks_match_comparing_every_place(spark):
    rng = random.Random(13)
    items = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(1, 24))) for _ in range(25)]
    texts = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60)) for _ in range(25)]
    for i in range(0, 25, 2):
        texts[i] += " " + " ".join(w for w in items[i].split() if rng.random() < 0.7)

    def leaked(item: list, text: list) -> bool:
        reach = len(item) + 2 * (4 + len(item) // 8)
        for start in range(len(text)):
            lengths = [0] * (len(item) + 1)
            for word in text[start:start + reach]:
                before = list(lengths)
                for n, own in enumerate(item, 1):
                    lengths[n] = before[n - 1] + 1 if word == own else max(before[n], lengths[n - 1])
            if lengths[-1] / len(item) >= 0.6:  # these items are all answer, so the weaker rule adds none
                return True
        return False

    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()} == {
        (i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if leaked(item.split(), text.split())}


def test_segments_match_repeated_maxima():
    """The best run of words is a segment; so are those of what lies before and behind it."""
    def maxima(totals: list, first: int, end: int) -> list:
        runs = [(totals[b] - totals[a], a - b, -a, b) for a in range(first, end) for b in range(a + 1, end + 1)]
        best = max(runs, default=(0,))
        if best[0] <= 0:
            return []
        a, b = -best[2], best[3]
        return maxima(totals, first, a) + [(a, b, best[0])] + maxima(totals, b, end)

    rng = random.Random(21)
    for _ in range(300):
        scores = [rng.choice([-1.25, -1.25, rng.uniform(0.5, 4)]) for _ in range(rng.randint(1, 25))]
        totals = [0.0]
        for score in scores:
            totals.append(totals[-1] + score)
        found = toxicity.segments([(i, s) for i, s in enumerate(scores) if s > 0], -1.25)
        expected = maxima(totals, 0, len(scores))
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert [f[2] for f in found] == pytest.approx([e[2] for e in expected])


def test_segments_of_many_marking_words_take_linear_time():
    marking = [(3 * i, 1.0) for i in range(200_000)]  # none joins another, and each begins lower than the last
    started = time.process_time()
    assert len(toxicity.segments(marking, -1.0)) == len(marking)
    assert time.process_time() - started < 5


def test_learning_sees_the_end_of_long_texts(spark):
    texts = ["short", "".join(chr(97 + i // 100) for i in range(2600))]
    whole, pieces = (r[0] for r in spark.createDataFrame(list(enumerate(texts)), "id long, text string").orderBy("id")
                     .select(learning.spread_pieces(F.col("text"), 400)).collect())
    assert whole == "short" and pieces.startswith("a") and pieces.endswith("z") and len(pieces.replace("\n", "")) == 400


def test_good_texts_are_judged_row_by_row(spark):
    model = quality.QualityModel(b"good words of a text " * 9, b"| 0 | 1 | 2 | 3 | 4 " * 9, np.array([5.0, 0, 0, 0]))
    rows = [(None, "good words of a text", 1), (7, "| 0 | 1 | 2 | 3 | 4 |", 2), (7, "words of a good text", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, predicted long")
    assert sorted(r.predicted for r in quality.good_texts(docs, model).collect()) == [1, 3]


def test_quality_is_learnt_from_every_labelled_text(spark):
    """The texts are made up and say nothing about their labels, so the score is the share of good ones."""
    words = [F.hash("doc_id", F.lit(i)).cast("string") for i in range(12)]
    docs = spark.range(13_000).withColumnRenamed("id", "doc_id").select("doc_id", F.concat_ws(" ", *words).alias("text"))
    labels = docs.selectExpr("doc_id", "int(doc_id % 4 <> 0) AS quality")
    found = quality.quality_scores(docs.where("doc_id < 500"), quality.learn_quality(docs, labels))
    assert found.agg(F.avg("score")).first()[0] == pytest.approx(0.75, abs=0.05)


def test_blocks_of_a_mix_hold_equal_shares(spark, monkeypatch):
    """Texts of low quality have keys far out; they too are spread over the blocks."""
    monkeypatch.setattr(mixing, "BLOCK_ROWS", 100)
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('7 ', int(1 + id % 50 * (id % 7))) AS text", "'web' AS source")
    blocks, stored = [], mixing.stored

    def seen(df):
        if "block" in df.columns:
            blocks.append(df.groupBy("block").count().toPandas()["count"])
        return stored(df)

    monkeypatch.setattr(mixing, "stored", seen)
    rows = mixing.mix_sources(docs).collect()
    assert max(blocks[0]) < 300 and len(blocks[0]) > 15
    assert sum(r.taken for r in rows) == pytest.approx(rows[0].target, rel=0.01)


def test_classifiers_on_held_out_texts(spark):
    """Bad texts are tables of words, toxic ones hold made-up insults."""
    rng = random.Random(4)
    rows = []
    for i in range(600):
        words = prose(rng, 80).split()
        if i % 4 == 0:
            words = [w + " |" for w in words]
        if i % 5 == 0:
            words[rng.randrange(70)] = words[rng.randrange(70)] = "blorgface"
        rows.append((i, " ".join(words), int(i % 4 != 0), int(i % 5 == 0)))
    data = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = data.where("doc_id % 3 <> 1")
    truth = {r[0]: r[2:] for r in rows}
    good = quality.quality_scores(data, quality.learn_quality(data, labels)).where("doc_id % 3 = 1").collect()
    toxic = toxicity.toxicity_scores(data, toxicity.learn_toxicity(data, labels)).where("doc_id % 3 = 1").collect()
    assert np.mean([r.predicted == truth[r.doc_id][0] for r in good]) > 0.97
    assert np.mean([r.predicted == truth[r.doc_id][1] for r in toxic]) > 0.97
