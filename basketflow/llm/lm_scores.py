"""How likely a language model finds each text: a probabilistic suffix tree over words.

The tree's states are contexts of up to two preceding words. A context becomes a state only where
the words after it differ enough from those after its shorter suffix; each state's distribution is
smoothed with that of its suffix. The root knows how often every word of the training texts occurs,
and spells words that they lack by a second suffix tree, over letters, learnt from the vocabulary.
Beside the model's score stands a plain word-frequency score as a base.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketflow.llm.scratch import stored
from basketflow.llm.words import text_chunks, word_bounds, word_hashes

CONTEXT = 2                     # words of the longest context
DEPTH = 4                       # bytes of the longest context of a letter (7 at most: runs are packed into 64 bits)
CHUNK_BYTES = 1 << 20
FREQUENT_SHARE = 2.0 ** -22     # of all tokens: at most 2^22 words, or word runs of one length, are frequent
END, SPACE = 10, 32
TEXT_END = np.uint64(1)         # stands for the end of a text among the hashes of words


def letters(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one row of letters: a space after each word, then an end sign.

    A to Z are lower-cased. In front of each text stand DEPTH end signs as its first context.
    Returns the row and where each text begins in it, the signs in front included.
    """
    starts, ends, ranges = word_bounds(data, offsets)
    words = np.diff(ranges)
    lengths = ends - starts
    before = np.append(0, np.cumsum(lengths + 1))
    begins = np.append(0, np.cumsum(np.diff(before[ranges]) + 1 + DEPTH))
    row = np.full(begins[-1], END, np.uint8)
    first = before[:-1] + np.repeat((DEPTH + 1) * np.arange(len(words)) + DEPTH, words)
    inside = np.arange(lengths.sum()) - np.repeat(np.append(0, np.cumsum(lengths))[:-1], lengths)
    own = data[np.repeat(starts, lengths) + inside]
    row[np.repeat(first, lengths) + inside] = own + np.uint8(32) * ((own >= 65) & (own <= 90))
    row[first + lengths] = SPACE
    return row, begins


def letter_runs(row: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each letter of each text, itself (lowest byte) and the DEPTH before it, nearest first.

    Returns the runs and where each text's begin.
    """
    runs = np.zeros(max(len(row) - DEPTH, 0), np.uint64)
    for back in range(DEPTH + 1):
        runs |= row[DEPTH - back:len(row) - back].astype(np.uint64) << np.uint64(8 * back)
    wanted = np.ones(len(runs), bool)
    for i in range(DEPTH):  # the signs in front of a text are not predicted
        at = begins[1:-1] - DEPTH + i
        wanted[at] = False
    return runs[wanted], begins[:-1] - DEPTH * np.arange(len(begins) - 1)


def _low_bytes(runs: np.ndarray, n: int) -> np.ndarray:
    return runs if n >= 8 else runs & np.uint64((1 << (8 * n)) - 1)


class Level(NamedTuple):
    """The states whose contexts have one length."""

    contexts: np.ndarray    # sorted
    fallback: np.ndarray    # what the suffix's probability is multiplied by for letters not seen here
    runs: np.ndarray        # sorted contexts with their next letter
    chances: np.ndarray     # smoothed probability of that letter


class SuffixTree(NamedTuple):
    """A probabilistic suffix tree."""

    root: np.ndarray        # probability of each byte without context
    levels: list[Level]

    def chances(self, runs: np.ndarray) -> np.ndarray:
        """Probability of each run's last letter after the longest context that is a state."""
        result = self.root[(runs & np.uint64(255)).astype(np.int64)]
        open_ = np.arange(len(runs))
        for depth, level in enumerate(self.levels, 1):
            if not len(level.contexts) or not len(open_):
                break
            own = _low_bytes(runs[open_], depth + 1)
            at = np.minimum(np.searchsorted(level.contexts, own >> np.uint64(8)), len(level.contexts) - 1)
            state = level.contexts[at] == own >> np.uint64(8)
            open_, own, at = open_[state], own[state], at[state]
            entry = np.minimum(np.searchsorted(level.runs, own), len(level.runs) - 1)
            result[open_] = np.where(level.runs[entry] == own, level.chances[entry], level.fallback[at] * result[open_])
        return result


def tree_top(pairs: np.ndarray, counts: np.ndarray) -> SuffixTree:
    """The states of no letter and of one, from how often each letter follows each other one."""
    root = 0.5 + np.bincount((pairs & np.uint64(255)).astype(np.int64), counts, 256)
    top = SuffixTree(root / root.sum(), [])
    order = np.argsort(pairs)
    top.levels.append(_level(*_states(pairs[order]), pairs[order], counts[order].astype(float), top))
    return top


def grow_tree(runs: np.ndarray, counts: np.ndarray, top: SuffixTree) -> SuffixTree:
    """The tree below ``top``, from letter runs and how often each occurs.

    A context stays when its letters' log-likelihood gain over its suffix pays for stating them
    (half a log of its count for each), or when a longer context that stays ends in it. Contexts
    with different last two letters don't touch each other, so runs can be split by these.
    """
    full = SuffixTree(top.root, top.levels[:1])
    candidates = []
    for depth in range(2, DEPTH + 1):
        own, own_counts = _merged([_low_bytes(runs, depth + 1)], [counts])
        contexts, state, kinds = _states(own)
        total = np.bincount(state, own_counts, len(contexts))
        gain = np.bincount(state, own_counts * np.log(own_counts / total[state] / full.chances(own)), len(contexts))
        candidates.append((contexts, state, kinds, own, own_counts, gain > kinds * np.log(total + 1) / 2))
        full.levels.append(_level(*candidates[-1][:5], full))
    keep = [c[-1].copy() for c in candidates]
    for i in range(len(candidates) - 1, 0, -1):
        suffixes = np.unique(_low_bytes(candidates[i][0][keep[i]], i + 1))
        keep[i - 1] |= np.isin(candidates[i - 1][0], suffixes)
    tree = SuffixTree(top.root, top.levels[:1])
    for (contexts, state, kinds, own, own_counts, _), kept in zip(candidates, keep):
        rows = kept[state]
        renumbered = np.cumsum(kept) - 1
        tree.levels.append(_level(contexts[kept], renumbered[state[rows]], kinds[kept], own[rows], own_counts[rows], tree))
    return tree


def _states(runs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts of sorted runs, which of them each run has, and how many letters follow each."""
    return np.unique(runs >> np.uint64(8), return_inverse=True, return_counts=True)


def _level(contexts, state, kinds, runs, counts, shorter: SuffixTree) -> Level:
    """A level smoothed with the shorter ones, each weighing as much as the state has kinds of letters."""
    total = np.bincount(state, counts, len(contexts))
    fallback = kinds / (total + kinds)
    return Level(contexts, fallback, runs, counts / (total + kinds)[state] + fallback[state] * shorter.chances(runs))


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    every, index = np.unique(np.concatenate(keys), return_inverse=True)
    return every, np.bincount(index, np.concatenate(counts), len(every)).astype(np.int64)


def _counts(found_in):
    """Counts of the keys that ``found_in`` gives for a run of texts, within an input partition; parts
    are merged as they grow."""
    def run(batches):
        keys, counts, size = [], [], 0
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                own = np.unique(found_in(data, offsets), return_counts=True)
                keys.append(own[0])
                counts.append(own[1])
                size += len(own[0])
                if size > 1_500_000:
                    merged = _merged(keys, counts)
                    if len(merged[0]) > 750_000:
                        yield _rows(*merged)
                        keys, counts, size = [], [], 0
                    else:
                        keys, counts, size = [merged[0]], [merged[1]], len(merged[0])
        if keys:
            yield _rows(*_merged(keys, counts))

    def _rows(every, totals):
        return pa.RecordBatch.from_arrays([pa.array(every.view(np.int64)), pa.array(totals)], ["key", "n"])

    return run


def _runs_of(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return letter_runs(*letters(data, offsets))[0]


def _arrays(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    table = df.toArrow()
    return table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()


def letter_chances(docs: DataFrame, training: Column) -> DataFrame:
    """Every letter run of ``docs`` (key), how often it occurs (n) and the log10 of its last letter's
    probability in the tree of the ``training`` rows (chance)."""
    learned = F.coalesce(training, F.lit(False))
    runs = stored(
        docs.where(learned).select("text").mapInArrow(_counts(_runs_of), "key long, n long").withColumn("learned", F.col("n"))
        .union(docs.where(~learned).select("text").mapInArrow(_counts(_runs_of), "key long, n long").withColumn("learned", F.lit(0)))
        .groupBy("key").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")))
    top = docs.sparkSession.sparkContext.broadcast(tree_top(*_arrays(
        runs.where("learned > 0").groupBy(F.col("key").bitwiseAND(F.lit(0xFFFF)).alias("key")).agg(F.sum("learned").alias("n")))))

    def grow(batches):
        parts = [batch for batch in batches if batch.num_rows]
        if parts:
            table = pa.Table.from_batches(parts)
            keys, counts = table["key"].to_numpy().view(np.uint64), table["learned"].to_numpy()
            tree = grow_tree(keys[counts > 0], counts[counts > 0], top.value)
            result = pa.table({"key": table["key"], "n": table["n"], "chance": np.log10(tree.chances(keys))})
            yield from result.combine_chunks().to_batches()

    branch = F.shiftrightunsigned("key", 8).bitwiseAND(F.lit(0xFFFF))
    return stored(runs.repartition(branch).mapInArrow(grow, "key long, n long, chance double"))


def vocabulary(docs: DataFrame, training: Column) -> DataFrame:
    """Every word of ``docs``: its hash (key), itself (text) and how often the ``training`` rows have it (n)."""
    def words(batches):
        for batch in batches:
            learned = batch.column(1).to_numpy(zero_copy_only=False)
            for first, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                hashes, ranges = word_hashes(data, offsets)
                starts, ends, _ = word_bounds(data, offsets)
                keys, at, which = np.unique(hashes, return_index=True, return_inverse=True)
                counts = np.bincount(which, np.repeat(learned[first:first + len(offsets) - 1], np.diff(ranges)), len(keys))
                bounds = np.append(0, np.cumsum(ends[at] - starts[at]))
                own = data[np.arange(bounds[-1]) + np.repeat(starts[at] - bounds[:-1], np.diff(bounds))]
                own = own + np.uint8(32) * ((own >= 65) & (own <= 90))
                text = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(own))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), text.cast(pa.string()), pa.array(counts.astype(np.int64))], ["key", "text", "n"])

    return stored(docs.select("text", F.coalesce(training, F.lit(False)).alias("learned"))
                  .mapInArrow(words, "key long, text string, n long").groupBy("key", "text").agg(F.sum("n").alias("n")))


def spellings(words: DataFrame) -> DataFrame:
    """The log10 probability (spelt) of the letters of each word (key) that training lacks (n = 0)."""
    def runs(batches):
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                found, begins = letter_runs(*letters(data, offsets))
                keys = batch.column(0).slice(first, len(offsets) - 1).to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(keys, np.diff(begins, append=len(found)))), pa.array(found.view(np.int64))], ["key", "run"])

    chances = letter_chances(words, F.col("n") > 0).select(F.col("key").alias("run"), "chance")
    return (words.where("n = 0").select("key", "text").mapInArrow(runs, "key long, run long")
            .join(chances, "run").groupBy("key").agg(F.sum("chance").alias("spelt")))


class WordRuns(NamedTuple):
    """Frequent runs of one number of words, the last of which is predicted from those before it.

    A run of two or more is named by the places of its first words and of its last words among the
    runs that are one word shorter.
    """

    keys: np.ndarray        # sorted
    counts: np.ndarray
    chances: np.ndarray     # smoothed probability of the last word
    fallback: np.ndarray    # for a run as context: what the suffix's probability is multiplied by for other words


def word_tree_level(keys: np.ndarray, counts: np.ndarray, shorter: WordRuns) -> WordRuns:
    """Runs one word longer than ``shorter``, whose ``fallback`` is set for the contexts that become states.

    A context becomes a state when the log-likelihood that its distribution gains over its suffix
    pays for stating its words (half a log of its count for each).
    """
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    context, suffix = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    n = len(shorter.keys)
    kinds, listed = np.bincount(context, minlength=n), np.bincount(context, counts, n)
    others = shorter.counts - listed
    fallback = (kinds + others) / (shorter.counts + kinds)
    before = shorter.chances[suffix]
    chances = counts / (shorter.counts + kinds)[context] + fallback[context] * before
    gain = np.bincount(context, counts * np.log(chances / before), n) + others * np.log(np.where(kinds, fallback, 1))
    state = gain > kinds * np.log(shorter.counts + 1) / 2
    shorter.fallback[:] = np.where(state, fallback, 1)
    return WordRuns(keys, counts, np.where(state[context], chances, before), np.ones(len(keys)))


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts as one row of tokens, an end before and after each text's words, and where each text begins."""
    hashes, ranges = word_hashes(data, offsets)
    begins = ranges + 2 * np.arange(len(ranges))
    row = np.full(begins[-1], TEXT_END)
    row[np.arange(len(hashes)) + np.repeat(2 * np.arange(len(ranges) - 1) + 1, np.diff(ranges))] = hashes
    return row, begins


def _places(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands among sorted ones, -1 for none."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def _longer(places: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens that may end a frequent run one word longer, and the keys of these runs.

    Both its first and its last words must be frequent; the end before a text isn't predicted.
    """
    possible = (places[1:] >= 0) & (places[:-1] >= 0)
    possible[begins[1:-1] - 1] = False
    at = np.flatnonzero(possible) + 1
    return at, places[at - 1].astype(np.uint64) << np.uint64(32) | places[at].astype(np.uint64)


def _grow(learned: DataFrame, levels: list[WordRuns], least: float) -> WordRuns:
    """The next level of the tree: runs one word longer that the texts have ``least`` times or more."""
    model = learned.sparkSession.sparkContext.broadcast([level.keys for level in levels])

    def runs(data, offsets):
        row, begins = _tokens(data, offsets)
        places = _places(model.value[0], row)
        for keys in model.value[1:]:
            at, own = _longer(places, begins)
            places = np.full(len(row), -1)
            places[at] = _places(keys, own)
        return _longer(places, begins)[1]

    found = (learned.select("text").mapInArrow(_counts(runs), "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    return word_tree_level(*_arrays(found), levels[-1])


def lm_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log-probability of every whole text in ``docs`` (doc_id, text, any other columns).

    ``training`` says which rows the model and the word counts learn from. A text's tokens are its
    words, A to Z lower-cased, and one end; a null text counts as empty and has the end alone. Rows
    with equal texts are scored alike, whatever their doc_id. An empty table gives an empty result;
    without training rows every word is unknown.

    Words and word runs that make up a fixed share of the training tokens are few enough to be sent
    to every task; they are the contexts and continuations of the tree. Every rarer word is looked up
    by a join, and so are the letters of words that training lacks. These share the probability that
    words seen once have in training (the Good-Turing estimate), each by its spelling. After any
    context the probabilities of all next tokens sum to 1 at most.

    Returns doc_id, n_tokens, n_known (tokens seen in training), train_tokens, base_score (sum of
    log10 smoothed word frequencies) and score (log10 probability of the text).
    """
    learned = docs.where(training)
    words = vocabulary(docs, training)
    n_texts = learned.count()
    kinds, n_words, single = words.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") == 1)).first()
    total = n_words + n_texts
    kinds += int(n_texts > 0)
    log_total = float(np.log10(total + 0.5 * (kinds + 1)))
    unseen = min((single + 1) / (total + 2), 0.5)
    per_count = (1 - unseen) / max(total, 1)
    least = max(total * FREQUENT_SHARE, 1)
    keys, counts = _arrays(words.where(F.col("n") >= least))
    keys, counts = np.append(keys, TEXT_END), np.append(counts, n_texts)
    order = np.argsort(keys)
    # Without training texts an end has the chance of an unseen word.
    levels = [WordRuns(keys[order], counts[order], np.maximum(counts[order] * per_count, 0 if total else unseen), np.ones(len(keys)))]
    for _ in range(CONTEXT if total else 0):
        levels.append(_grow(learned, levels, max(least, 2)))
    model = docs.sparkSession.sparkContext.broadcast(levels[:1] + [level._replace(counts=None) for level in levels[1:]])

    def score(batches):
        tree = model.value
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                row, begins = _tokens(data, offsets)
                places = _places(tree[0].keys, row)
                known = places >= 0
                base = np.where(known, np.log10(tree[0].counts[places] + 0.5), 0)
                chance = np.where(known, tree[0].chances[places], 1)  # of a rare word: 1 until it is looked up
                for shorter, level in zip(tree, tree[1:]):
                    chance[1:] *= np.where(places[:-1] >= 0, shorter.fallback[places[:-1]], 1) if len(shorter.keys) else 1
                    at, own = _longer(places, begins)
                    places = np.full(len(row), -1)
                    places[at] = found = _places(level.keys, own)
                    chance[at[found >= 0]] = level.chances[found[found >= 0]]
                counted = known.copy()
                chance[begins[:-1]], base[begins[:-1]], counted[begins[:-1]] = 1, 0, False
                n_known, base, scores = (np.add.reduceat(x, begins[:-1]) for x in (counted.astype(np.int64), base, np.log10(chance)))
                rare = np.flatnonzero(~known)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(scores)), pa.array(np.diff(begins) - 1), pa.array(n_known),
                     pa.array(base), pa.array(scores),
                     pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, begins).astype(np.int32)), pa.array(row[rare].view(np.int64)))],
                    ["doc_id", "n_tokens", "n_known", "base", "score", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = stored(docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base double, score double, rare array<long>")
                    ).withColumn("row", F.monotonically_increasing_id())
    chances = words.where(F.col("n") < least).select("key", "n").join(spellings(words), "key", "left").select(
        "key", "n", F.when(F.col("n") > 0, F.log10(F.col("n") * per_count)).otherwise(F.col("spelt") + float(np.log10(unseen))).alias("chance"))
    rare = (
        scored.select("row", F.explode("rare").alias("key")).join(chances, "key")
        .groupBy("row").agg(F.count_if(F.col("n") > 0).alias("rare_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("rare_base"),
                            F.sum("chance").alias("rare_score"))
    )
    return (
        scored.drop("rare").join(rare, "row", "left").na.fill(0, ["rare_known", "rare_base", "rare_score"])
        .select("doc_id", "n_tokens", (F.col("n_known") + F.col("rare_known") - int(n_texts == 0)).alias("n_known"),
                F.lit(total).cast("long").alias("train_tokens"),
                (F.col("base") + F.col("rare_base") - F.col("n_tokens") * log_total).alias("base_score"),
                (F.col("score") + F.col("rare_score")).alias("score"))
    )
