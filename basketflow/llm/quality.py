"""Text quality by compression: which of two dictionaries, from good or bad texts, fits better, and whose words are likelier."""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.learning import fit_logistic_rows, probabilities
from basketflow.llm.scratch import stored
from basketflow.llm.words import text_chunks, word_bounds, word_hashes

DICTIONARY_BYTES = 96 << 10
PIECE_BYTES = 2048      # compressed against the dictionary alone
EXCERPT_BYTES = 256
EXCERPT_WORDS = 40
GROUPS = DICTIONARY_BYTES // EXCERPT_BYTES
TERMS = 1 << 16         # words are hashed to so many terms
RARE = 5                # texts added to each term's count, so that rare terms tell little
FEW_WORDS = 5           # added to a text's words, so that very short texts stay undecided
CHUNK_BYTES = 1 << 20
SHORT_BYTES = 60        # added to compressed sizes, so that very short texts stay undecided
LEVEL = 3


class QualityModel(NamedTuple):
    """Two zstandard dictionaries, how much likelier good texts hold each term, and the calibration."""

    good: bytes
    bad: bytes
    weights: np.ndarray
    odds: np.ndarray | None = None  # without them, the dictionaries decide alone


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def term_shares(texts: DataFrame) -> np.ndarray:
    """The shares of bad and of good texts that hold each term, counted in all of ``texts`` (text, label)."""
    def count(batches):
        totals = np.zeros((2, TERMS + 1), np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy()
            for first, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, ranges = word_hashes(data, offsets)
                own = label[first:first + len(ranges) - 1]
                once = np.unique(np.repeat(np.arange(len(own)), np.diff(ranges)) * TERMS + _terms(words))
                for value in (0, 1):
                    totals[value, :TERMS] += np.bincount(once[own[once // TERMS] == value] % TERMS, minlength=TERMS)
                    totals[value, TERMS] += (own == value).sum()
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals.ravel()[found])], ["place", "n"])

    table = texts.select("text", "label").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(2 * (TERMS + 1))
    totals[table["place"].to_numpy()] = table["n"].to_numpy()
    totals = totals.reshape(2, -1)
    return (totals[:, :-1] + RARE) / (totals[:, -1:] + 2 * RARE)


def _dictionaries(texts: DataFrame, shares: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionary contents of good and bad texts: the most telling excerpts of all ``texts`` (text, label).

    Texts are dealt into as many groups as excerpts fit, and the best excerpt of each group is taken, so
    that a dictionary holds many kinds of text. What good and bad texts share (headers, licences) tells
    nothing. Texts with equal beginnings are in one group, so copies take no room.
    """
    weights = (shares * np.log(shares / shares[::-1])).astype(np.float32)

    def choose(batches):
        for batch in batches:
            label, best = batch.column(1).to_numpy(), {}
            for first, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, ranges = word_hashes(data, offsets)
                starts, told = word_bounds(data, offsets)[0], weights[:, _terms(words)]
                for value, a, b, end in zip(label[first:].tolist(), ranges[:-1].tolist(), ranges[1:].tolist(), offsets[1:].tolist()):
                    if a < b:
                        total = np.append(0, np.cumsum(told[value, a:b], dtype=np.float64))
                        size = min(EXCERPT_WORDS, b - a)
                        sums = total[size:] - total[:-size]
                        at = int(sums.argmax())
                        begin = int(starts[a + at])
                        group = value, int(words[a:min(a + 8, b)].sum(dtype=np.uint64) % np.uint64(GROUPS))
                        found = float(sums[at]), data[begin:min(begin + EXCERPT_BYTES, end)].tobytes()
                        best[group] = max(best.get(group, found), found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([key[0] for key in best], pa.int32()), pa.array([key[1] for key in best], pa.int32()),
                 pa.array([found[0] for found in best.values()], pa.float64()), pa.array([found[1] for found in best.values()], pa.binary())],
                ["label", "part", "told", "excerpt"])

    chosen = texts.select("text", "label").mapInArrow(choose, "label int, part int, told double, excerpt binary").groupBy("label", "part").agg(
        F.max(F.struct("told", "excerpt")).alias("best")).orderBy("part").collect()
    good, bad = (b"\n".join(bytes(row.best.excerpt) for row in chosen if row.label == value)[:DICTIONARY_BYTES] for value in (1, 0))
    return good, bad


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    if len(dictionary) < 8:
        return zstandard.ZstdCompressor(level=LEVEL)
    content = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    content.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False, write_dict_id=False)


def compression_features(text: bytes, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """How a whole text compresses: the normalised difference of its sizes with the two
    dictionaries (above 0: nearer to good texts), and how far it shrinks with the better one, which
    tells texts that repeat themselves.

    The text is compressed in pieces, each against the dictionary alone; otherwise a long text's
    own content would hide what the dictionaries add. An empty text gives 0 throughout.
    """
    with_good, with_bad = _compressor(good), _compressor(bad)
    a = b = 0
    for i in range(0, len(text), PIECE_BYTES):
        piece = text[i:i + PIECE_BYTES]
        a += len(with_good.compress(piece))
        b += len(with_bad.compress(piece))
    if not text:
        return 0.0, 0.0, 0.0
    shrunk = np.log((min(a, b) + SHORT_BYTES) / (len(text) + 2 * SHORT_BYTES)) + 1
    return 10 * (b - a) / ((a + b) / 2 + SHORT_BYTES), float(shrunk), float(min(shrunk, 0) ** 2)


def learn_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Dictionaries and calibration from all texts with a 0 or 1 in ``labels`` (doc_id, quality).

    One half of the texts, read whole, decides what is in the dictionaries; the other half, unknown to
    them, calibrates the score. Equal texts are in the same half. Rows without an id, a text or a label
    teach nothing. Only counts, the chosen excerpts and the weights reach the driver.
    """
    known = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id IS NOT NULL AND label IN (0, 1)")
    # Labels grow with the corpus, so they are never sent whole to every executor.
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(known.hint("merge"), "doc_id").select("text", "label")
    first_half = F.xxhash64("text") % 2 == 0
    shares = term_shares(texts.where(first_half))
    odds = np.log(shares[1] / shares[0]).astype(np.float32)
    model = QualityModel(*_dictionaries(texts.where(first_half), shares), np.zeros(0), odds)

    def measure(batches):
        for batch in batches:
            features = pa.array(_features(batch.column(0), model).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([features, batch.column(1)], ["features", "label"])

    measured = texts.where(~first_half).mapInArrow(measure, "features array<double>, label int")
    return model._replace(weights=fit_logistic_rows(stored(measured), 4))


def good_texts(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The rows of ``docs`` (text, any other columns) that score 0.5 or more, as they are.

    Every row is judged by its own text alone, so ids may be null or repeat.
    """
    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(batch.schema.get_field_index("text")), model) >= 0.5))

    return docs.mapInArrow(keep, docs.schema)


def _features(texts: pa.Array, model: QualityModel) -> np.ndarray:
    """How every text compresses, and the mean log-odds of its words."""
    sizes = np.array([compression_features(t or b"", model.good, model.bad) for t in texts.cast(pa.binary()).to_pylist()]).reshape(-1, 3)
    if model.odds is None:
        return sizes
    means = [np.zeros(0)]
    for _, data, offsets in text_chunks(texts, CHUNK_BYTES):
        words, ranges = word_hashes(data, offsets)
        total = np.append(0, np.cumsum(model.odds[_terms(words)], dtype=np.float64))
        means.append((total[ranges[1:]] - total[ranges[:-1]]) / (np.diff(ranges) + FEW_WORDS))
    return np.column_stack([sizes, np.concatenate(means)])


def _scores(texts: pa.Array, model: QualityModel) -> np.ndarray:
    return probabilities(_features(texts, model), model.weights)


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The quality of every whole text in ``docs`` (doc_id, text, any other columns).

    A null text counts as empty; an empty text gets the score of one that fits both dictionaries
    alike. Rows with equal ids or texts are scored each on its own. An empty table gives an empty
    result.

    Returns doc_id, score (0 to 1, higher: label 1 likelier) and predicted (1 from 0.5).
    """
    def score(batches):
        for batch in batches:
            found = _scores(batch.column(1), model)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                ["doc_id", "score", "predicted"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, predicted int")
