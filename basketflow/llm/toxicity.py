"""Toxic passages as maximum-scoring segments over word log-odds."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketflow.llm.learning import fit_logistic, labelled_rows, probabilities
from basketflow.llm.words import mix, text_chunks, word_bounds, word_hashes

STEM_BYTES = 4
LEAST_RATIO = 4.0       # words that mark a passage are this much likelier in toxic texts
LEAST_DEVIATION = 4.0   # and deviate by so many standard deviations
SLICES = 16
PRIOR = 0.5             # pseudo-count of the symmetric Dirichlet prior


class ToxicityModel(NamedTuple):
    """Scores of marking words, the extreme-value law of chance segments, and the calibration."""

    keys: np.ndarray      # sorted feature keys
    odds: np.ndarray      # their log-odds
    other: float          # log-odds of every other word, below 0
    decay: float          # a chance segment reaches S in n words about scale * n * exp(-decay * S) times
    scale: float
    weights: np.ndarray


def word_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per word its own key and the key of its first bytes, and each text's range of words."""
    words, ranges = word_hashes(data, offsets)
    starts, ends, _ = word_bounds(data, offsets)
    stems = np.zeros(len(starts), np.uint64)
    for i in range(STEM_BYTES):
        at = np.minimum(starts + i, max(len(data) - 1, 0))
        byte = data[at].astype(np.uint64) if len(data) else stems
        byte = byte + np.uint64(32) * ((byte >= 65) & (byte <= 90))
        stems |= np.where(starts + i < ends, byte, np.uint64(0)) << np.uint64(8 * i)
    return words, mix(stems + np.uint64(1 << 40)), ranges


def log_odds(words: np.ndarray, stems: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Keys and log-odds of the words and stems that mark toxic texts, and those of other words.

    A word counts once for each pair of neighbours it has, so copies of a text add nothing.
    """
    counted, total_t, total_c = [], 0, 0
    # A context holds its word, so words can be counted in slices; that keeps the arrays short.
    for part in range(SLICES):
        own = np.flatnonzero(words % np.uint64(SLICES) == part)
        before, after = words[np.maximum(own - 1, 0)], words[np.minimum(own + 1, len(words) - 1)]
        context = mix(before ^ mix(words[own] ^ mix(after))) ^ label[own].astype(np.uint64)
        once = own[np.unique(context, return_index=True)[1]]
        toxic = label[once].astype(bool)
        total_t, total_c = total_t + int(toxic.sum()), total_c + int((~toxic).sum())
        for features in (words[once], stems[once]):
            found, index = np.unique(features, return_inverse=True)
            counted.append((found, *(np.bincount(index[rows], minlength=len(found)) for rows in (toxic, ~toxic))))
    keys, index = np.unique(np.concatenate([c[0] for c in counted]), return_inverse=True)
    t, c = (np.bincount(index, np.concatenate([own[i] for own in counted]), len(keys)) for i in (1, 2))
    total_t, total_c = max(total_t, 1), max(total_c, 1)
    odds = np.log((t + PRIOR) / (total_t + PRIOR)) - np.log((c + PRIOR) / (total_c + PRIOR))
    share = total_t / (total_t + total_c)
    expected_t, expected_c = (t + c) * share, (t + c) * (1 - share)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = 2 * (np.where(t > 0, t * np.log(t / expected_t), 0) + np.where(c > 0, c * np.log(c / expected_c), 0))
    marking = (odds >= np.log(LEAST_RATIO)) & (surprise >= LEAST_DEVIATION ** 2)
    seen_t = min(t[marking].sum() / total_t, 0.5)
    seen_c = min(c[marking].sum() / total_c, seen_t)
    return keys[marking], odds[marking], float(np.log((1 - seen_t) / (1 - seen_c))) - 1e-3


def segments(scores: list[tuple[int, float]], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a word sequence, in linear time.

    ``scores`` holds the (position, score) of the words above 0 in order; every other word scores
    ``other`` (below 0). Returns (first word, one past the last, score).
    """
    # Start, end, total before, total after, and the nearest earlier segment that began lower. All between
    # the two began no lower, so a search passes over them at once.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, 0
    for at, score in scores:
        total += (at - last) * other
        start, before = at, total
        total += score
        last = at + 1
        # Join with the nearest earlier segment that began lower, unless that one ended higher.
        held = len(found) - 1
        while held >= 0:
            while held >= 0 and found[held][2] >= before:
                held = found[held][4]
            if held < 0 or found[held][3] >= total:
                break
            start, before = found[held][0], found[held][2]
            del found[held:]
            held = len(found) - 1
        found.append((start, last, before, total, held))
    return [(a, b, y - x) for a, b, x, y, _ in found]


def toxic_segments(words: np.ndarray, stems: np.ndarray, ranges: np.ndarray, keys: np.ndarray, odds: np.ndarray,
                   other: float) -> list[list[tuple[int, int, float]]]:
    """The maximal segments of every text."""
    if not len(keys) or not len(words):
        return [[] for _ in ranges[1:]]
    best = np.full(len(words), -np.inf)
    for values in (words, stems):
        at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
        best = np.maximum(best, np.where(keys[at] == values, odds[at], -np.inf))
    hits = np.flatnonzero(best > 0)
    bounds = np.searchsorted(hits, ranges)
    return [segments([(int(h - first), float(best[h])) for h in hits[a:b]], other) if b > a else []
            for first, a, b in zip(ranges[:-1], bounds[:-1], bounds[1:])]


def _evidence(found: list[tuple[int, int, float]], n_words: int, decay: float, scale: float) -> list[float]:
    """Beyond chance: the best segment's and all significant segments' log improbability."""
    beyond = [decay * s - np.log(max(scale * n_words, 1e-9)) for _, _, s in found]
    significant = [x for x in beyond if x > 3]  # expected less than once in 20 such texts
    return [min(max(significant, default=0.0), 50.0), np.log1p(sum(significant))]


def _chance(found: list, sizes: np.ndarray, clean: np.ndarray, odds: np.ndarray, other: float) -> tuple[float, float]:
    """The law that the best segments of clean texts follow."""
    best = [max(s for _, _, s in f) for f, c in zip(found, clean) if c and f]
    floor = float(odds.min()) if len(odds) else 1.0
    decay = 1 / max(float(np.mean(best)) - floor, 1.0) if best else 1.0
    return decay, (len(best) + 0.5) * np.exp(decay * floor) / max(float(sizes[clean].sum()), 1.0)


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 5000, most_chars: int = 100_000) -> ToxicityModel:
    """Word scores and calibration from ``labels`` (doc_id, toxic 0 or 1).

    Reads at most ``most_rows`` texts of each label; of texts longer than ``most_chars`` characters so many,
    spread over the whole text. One task learns from this bounded sample, and only the model reaches
    the driver.
    """
    def fit(sample: pa.Table) -> pa.Table:
        model = _fit(sample.sort_by("doc_id"))
        return pa.table({
            "keys": pa.array([model.keys.view(np.int64)], pa.list_(pa.int64())), "odds": pa.array([model.odds], pa.list_(pa.float64())),
            "other": [float(model.other)], "decay": [float(model.decay)], "scale": [float(model.scale)],
            "weights": pa.array([model.weights], pa.list_(pa.float64()))})

    found = labelled_rows(docs, labels, "toxic", most_rows, most_chars).groupBy().applyInArrow(
        fit, "keys array<long>, odds array<double>, other double, decay double, scale double, weights array<double>").toArrow()
    if not found.num_rows:  # nothing is labelled
        return _fit(pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}))
    keys, odds, weights = (found[c].combine_chunks().flatten().to_numpy() for c in ("keys", "odds", "weights"))
    return ToxicityModel(keys.view(np.uint64), odds, *(found[c][0].as_py() for c in ("other", "decay", "scale")), weights)


def _fit(sample: pa.Table) -> ToxicityModel:
    """The model of a sample (text, label), in the order of its rows.

    For the calibration, each half of the texts is scored with the word scores of the other half.
    """
    parts, label = [], sample["label"].to_numpy()
    for _, data, offsets in text_chunks(sample["text"], 1 << 20):
        words, stems, ranges = word_features(data, offsets)
        parts += [(words[a:b], stems[a:b]) for a, b in zip(ranges[:-1], ranges[1:])]
    if not parts:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -1.0, 1.0, 1.0, fit_logistic(np.zeros((0, 2)), label))
    # Equal beginnings share a half, so that copies do not vouch for each other.
    fold = np.array([int(w[:8].sum(dtype=np.uint64) >> np.uint64(20)) % 2 for w, _ in parts])
    sizes = np.array([len(w) for w, _ in parts])

    def learn(rows: np.ndarray):
        if not len(rows):
            return np.zeros(0, np.uint64), np.zeros(0), -1.0
        return log_odds(np.concatenate([parts[i][0] for i in rows]), np.concatenate([parts[i][1] for i in rows]),
                        np.repeat(label[rows], sizes[rows]))

    def find(rows: np.ndarray, keys: np.ndarray, odds: np.ndarray, other: float) -> list:
        return toxic_segments(np.concatenate([parts[i][0] for i in rows]), np.concatenate([parts[i][1] for i in rows]),
                              np.append(0, np.cumsum(sizes[rows])), keys, odds, other) if len(rows) else []

    features = np.zeros((len(parts), 2))
    for own in (0, 1):
        rows = np.flatnonzero(fold == own)
        scores = learn(np.flatnonzero(fold != own))
        found = find(rows, *scores)
        law = _chance(found, sizes[rows], label[rows] == 0, *scores[1:])
        for i, f in zip(rows, found):
            features[i] = _evidence(f, sizes[i], *law)
    keys, odds, other = learn(np.arange(len(parts)))
    law = _chance(find(np.arange(len(parts)), keys, odds, other), sizes, label == 0, odds, other)
    return ToxicityModel(keys, odds, other, *law, fit_logistic(features, label))


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The toxicity of every whole text in ``docs`` (doc_id, text, any other columns).

    Every maximal segment whose score is beyond chance for a text of that length is reported. A
    null text counts as empty; a text without such a segment gets the lowest score. Rows with
    equal ids or texts are scored each on its own. An empty table gives an empty result.

    Returns doc_id, score (0 to 1, higher: label 1 likelier), predicted (1 from 0.5) and passages,
    an array of (first_word, end_word, score), word positions counted from 0, the end exclusive.
    """
    passage = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("score", pa.float64())])

    def score(batches):
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column(1)):
                words, stems, ranges = word_features(data, offsets)
                found = toxic_segments(words, stems, ranges, model.keys, model.odds, model.other)
                sizes = np.diff(ranges)
                features = np.array([_evidence(f, n, model.decay, model.scale) for f, n in zip(found, sizes)])
                result = probabilities(features, model.weights)
                passages = [[{"first_word": a, "end_word": b, "score": s} for a, b, s in f
                             if _evidence([(a, b, s)], n, model.decay, model.scale)[0] > 0] for f, n in zip(found, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(found)), pa.array(result),
                     pa.array((result >= 0.5).astype(np.int32)), pa.array(passages, pa.list_(passage))],
                    ["doc_id", "score", "predicted", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int, "
               "passages array<struct<first_word: long, end_word: long, score: double>>")
