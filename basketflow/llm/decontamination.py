"""Finding benchmark items in a corpus, also reworded ones.

Passages of texts that lie near one of an item in a latent space of TF-IDF terms are candidates, and so
are places with enough of an item's rarest words. The longest common subsequence and the answer decide.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.words import text_chunks, word_hashes

BUCKETS = 1 << 16       # words are hashed to so many terms
RANK = 48               # latent dimensions
WINDOW = 8              # words of a passage in the latent space
STRIDE = 2              # words between the passages of a text
LEAST_COSINE = 0.65     # of a passage with one of an item, to be a candidate
LEAST_WEIGHT = 0.8      # of an item's heaviest passage, that a passage must have in benchmark words
TELLING = 4             # of an item's rarest words, that a place must have to be looked at
LEAST_SHARED = 0.6      # of an item's words stand in the text in the same order
REWORDED_SHARED = 0.45  # enough if the answer is there too
LEAST_ANSWER = 0.8
BLOCK_ITEMS = 2000      # benchmark items searched for in one pass
CHUNK_BYTES = 1 << 20
RUN_BYTES = 4 << 20     # of texts cut into passages together
SLICE = 4096            # terms or passages whose vectors are summed together


def _terms(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(48)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term, from all texts."""
    def count(batches):
        totals = np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            for _, data, offsets in text_chunks(batch.column(0), CHUNK_BYTES):
                words, ranges = word_hashes(data, offsets)
                owner = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
                once = np.unique(owner * BUCKETS + _terms(words))
                totals[:BUCKETS] += np.bincount(once % BUCKETS, minlength=BUCKETS)
                totals[BUCKETS] += len(ranges) - 1
        found = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(totals[found])], ["term", "n"])

    table = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS + 1)
    totals[table["term"].to_numpy()] = table["n"].to_numpy()
    return np.log((totals[-1] + 1) / (totals[:-1] + 0.5)).clip(0.01).astype(np.float32)


def latent_terms(docs: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Terms in RANK latent dimensions, by randomised SVD of the TF-IDF passages of all texts.

    Every task multiplies its passages A with a random matrix R and back. The sum Y = A'(A R) spans
    the leading right singular vectors, and Y (R'Y)^-1 Y' stands in for A'A (Nystroem's method), so one
    pass gives the singular values too, by which the dimensions are evened out. There is one product
    a core, and products are summed in slices of terms, so only the sum reaches the driver.
    """
    schema = "first long, part binary"

    def mixing() -> np.ndarray:
        return np.random.default_rng(11).standard_normal((BUCKETS, RANK), np.float32)

    def multiply(batches):
        matrix = np.zeros((BUCKETS + 1, RANK), np.float32)
        np.multiply(mixing(), weights[:, None], out=matrix[:BUCKETS])
        total = np.zeros((RANK, BUCKETS + 1))
        for batch in batches:
            for first, _, offsets in text_chunks(batch.column(0), RUN_BYTES):
                run = text_chunks(batch.column(0).slice(first, len(offsets) - 1), CHUNK_BYTES)
                terms = np.concatenate([_terms(word_hashes(data, own)[0]) for _, data, own in run])
                # The last passage is filled up with a term of no weight.
                terms = np.append(terms, np.full(-len(terms) % WINDOW, BUCKETS)).reshape(-1, WINDOW)
                rows = np.empty((RANK, len(terms)), np.float32)
                for i in range(0, len(terms), SLICE):
                    rows[:, i:i + SLICE] = sum(matrix[column] for column in terms[i:i + SLICE].T).T
                for dimension, column in zip(total, rows):
                    dimension += np.bincount(terms.ravel(), np.repeat(column, WINDOW), BUCKETS + 1)
        for first in range(0, BUCKETS, SLICE):
            part = (total[:, first:first + SLICE].T * weights[first:first + SLICE, None]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([first]), pa.array([part.tobytes()], pa.binary())], ["first", "part"])

    def add(parts: pa.Table) -> pa.Table:
        # In a fixed order, so that reruns agree to the last bit.
        total = sum(np.frombuffer(part, np.float32) for part in sorted(parts["part"].to_pylist()))
        return pa.table({"first": parts["first"][:1], "part": pa.array([total.tobytes()], pa.binary())})

    product = np.zeros((BUCKETS, RANK), np.float32)
    tasks = docs.sparkSession.sparkContext.defaultParallelism
    summed = docs.select("text").coalesce(tasks).mapInArrow(multiply, schema).groupBy("first").applyInArrow(add, schema)
    for row in summed.collect():
        product[row.first:row.first + SLICE] = np.frombuffer(row.part, np.float32).reshape(-1, RANK)
    basis = _orthonormal(product)
    own = (basis.T @ product).astype(np.float64)
    inner = (mixing().T @ product).astype(np.float64)
    squares, turn = np.linalg.eigh(own @ np.linalg.pinv((inner + inner.T) / 2, hermitian=True) @ own.T)
    return (basis @ turn / np.sqrt(np.maximum(squares, squares.max() * 1e-4 + 1e-9))).astype(np.float32)


def _orthonormal(columns: np.ndarray) -> np.ndarray:
    """An orthonormal basis of the columns' span, from their small matrix of inner products."""
    for _ in range(2):  # the second pass removes what rounding left in the first
        inner = sum(part.T @ part for part in (columns[i:i + SLICE].astype(np.float64) for i in range(0, len(columns), SLICE)))
        squares, turn = np.linalg.eigh(inner)
        columns = columns @ (turn / np.sqrt(np.maximum(squares, squares.max() * 1e-12 + 1e-30))).astype(np.float32)
    return columns


class Benchmark(NamedTuple):
    """Benchmark items prepared for the search."""

    ids: list               # of the items
    hashes: list            # per item its words in order
    words: list             # per item, bit masks of the positions of each of its words
    answers: list           # per item where its answer begins in them
    reaches: np.ndarray     # per item how many words of a text its words may be spread over
    least: np.ndarray       # per item how many telling words a place must have
    telling: np.ndarray     # sorted hashes of all items' telling words
    bounds: np.ndarray      # where the items of each telling word begin in ``holders``
    holders: np.ndarray     # items by telling word
    vocabulary: np.ndarray  # sorted hashes of all items' words
    passages: np.ndarray    # latent unit vectors of the items' passages
    owners: np.ndarray      # item of each passage
    firsts: np.ndarray      # its first word in the item
    lightest: float         # weight of the heaviest passage of the item where that is least


def _answer_start(text: str, n_words: int) -> int:
    """The answer is the item's last line, or else its last sentence; its first word's position."""
    body = text.rstrip()
    cut = body.rfind("\n") + 1
    if not cut:
        cut = max(body.rfind(mark, 0, len(body) - 1) for mark in (". ", "? ", "! ")) + 1
    words_before = len([w for w in body[:cut].split(" ") if w.strip()]) if cut else 0
    return words_before if words_before < n_words else 0


def _passages(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray, latent: np.ndarray) -> np.ndarray:
    """Latent unit vectors of the passages that begin at ``starts``, of WINDOW words or up to ``ends``."""
    vectors = np.zeros((len(starts), RANK), np.float32)
    for i in range(WINDOW):
        terms = _terms(words[np.minimum(starts + i, len(words) - 1)])
        vectors += latent[terms] * (weights[terms] * (starts + i < ends))[:, None]
    return vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)


def _prepare(items: list, weights: np.ndarray, latent: np.ndarray) -> Benchmark:
    """A leak has ``needed`` words of its item at least, so it misses few of them.

    Of any ``size - needed + k`` words of the item it has k or more. The rarest are taken as the
    item's telling words, because few other places have them.
    """
    texts = [item.text or "" for item in items]
    ids, own_hashes, words, answers, reaches, least, telling, holders = [], [], [], [], [], [], [], []
    for first, data, offsets in text_chunks(pa.array(texts, pa.string())):
        hashes, ranges = word_hashes(data, offsets)
        for i, (a, b) in enumerate(zip(ranges[:-1], ranges[1:])):
            if a == b:
                continue
            own, size = hashes[a:b], int(b - a)
            needed = _needed(size)
            least.append(min(TELLING, needed))
            rarest = np.unique(own[np.argsort(-weights[_terms(own)], kind="stable")[:size - needed + least[-1]]])
            telling.append(rarest)
            holders.append(np.full(len(rarest), len(ids)))
            ids.append(items[first + i].item_id)
            own_hashes.append(own)
            words.append(word_positions(own))
            answers.append(_answer_start(texts[first + i], size))
            reaches.append(size + 2 * (4 + size // 8))
    sizes = np.array([len(own) for own in own_hashes], np.int64)
    all_words = np.concatenate([np.zeros(0, np.uint64), *own_hashes])
    counts, begins = np.maximum(sizes - WINDOW + 1, 1), np.cumsum(sizes) - sizes
    owners = np.repeat(np.arange(len(ids)), counts)
    firsts = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    starts, ends = begins[owners] + firsts, np.minimum(begins[owners] + firsts + WINDOW, (begins + sizes)[owners])
    total = np.append(0, np.cumsum(_mass(all_words, weights)))
    heaviest = np.maximum.reduceat(total[ends] - total[starts], np.cumsum(counts) - counts) if ids else np.zeros(1)
    every = np.concatenate([np.zeros(0, np.uint64), *telling])
    order = np.argsort(every, kind="stable")
    distinct, holder_starts = np.unique(every[order], return_index=True)
    return Benchmark(ids, own_hashes, words, answers, np.array(reaches, np.int64), np.array(least, np.int64), distinct,
                     np.append(holder_starts, len(every)), np.concatenate([np.zeros(0, np.int64), *holders])[order],
                     np.unique(all_words), _passages(all_words, starts, ends, weights, latent), owners, firsts, float(heaviest.min()))


def _mass(words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """What each word adds to the squared length of a passage."""
    return weights[_terms(words)].astype(np.float64) ** 2


def _needed(size: int) -> int:
    """The fewest words of an item of ``size`` words that can count as a leak."""
    return next(n for n in range(int(REWORDED_SHARED * size), size + 1) if n and n / size >= REWORDED_SHARED)


def word_positions(words: np.ndarray) -> dict[int, int]:
    """For each word a bit mask of where it stands."""
    where: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        where[word] = where.get(word, 0) | 1 << i
    return where


def common_subsequence(item: dict[int, int], size: int, text: list[int]) -> int:
    """Which words of an item form a longest common subsequence with ``text``, as a bit mask."""
    every = (1 << size) - 1
    open_ = every
    for word in text:
        if word in item:
            hit = open_ & item[word]
            open_ = ((open_ + hit) | (open_ - hit)) & every
    return every & ~open_


def _latent_places(words: np.ndarray, ranges: np.ndarray, weights: np.ndarray, latent: np.ndarray, found: Benchmark):
    """Stretches of texts around passages near one of an item: (text, item, first word, end word)."""
    at = np.minimum(np.searchsorted(found.vocabulary, words), len(found.vocabulary) - 1)
    mass = _mass(words, weights)
    total = np.append(0, np.cumsum(mass))
    shared = np.append(0, np.cumsum(np.where(found.vocabulary[at] == words, mass, 0)))
    # Passages begin every STRIDE words of a text, and the last one ends with it.
    sizes = np.diff(ranges)
    counts = np.where(sizes > 0, np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1), 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = ranges[owner] + np.minimum(number * STRIDE, np.maximum(sizes[owner] - WINDOW, 0))
    end = np.minimum(start + WINDOW, ranges[owner + 1])
    # Passages without benchmark words of some weight, or with heavier others, resemble no item.
    common = shared[end] - shared[start]
    likely = np.flatnonzero((common >= LEAST_COSINE ** 2 * (total[end] - total[start])) & (common >= LEAST_WEIGHT * found.lightest))
    near = [np.zeros((2, 0), np.int64)]
    for rows in np.array_split(likely, len(likely) * len(found.owners) // (1 << 23) + 1):
        cosines = _passages(words, start[rows], end[rows], weights, latent) @ found.passages.T
        row, passage = np.nonzero(cosines >= LEAST_COSINE)
        near.append(np.stack([rows[row], passage]))
    row, passage = np.concatenate(near, axis=1)
    text, item = owner[row], found.owners[passage]
    size = np.array([len(own) for own in found.hashes])[item]
    begin, slack = start[row] - found.firsts[passage], (found.reaches[item] - size) // 2
    low, high = np.maximum(begin - slack, ranges[text]), np.minimum(begin + size + slack, ranges[text + 1])
    order = np.lexsort((low, text, item))
    yield from _joined(text[order], item[order], low[order], high[order])


def _joined(text: np.ndarray, item: np.ndarray, low: np.ndarray, high: np.ndarray):
    """Sorted stretches (text, item, first word, end word) with those that overlap made one."""
    if len(text):
        new = np.append(True, (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (low[1:] > high[:-1]))
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(new)) - 1
        yield from zip(text[begins].tolist(), item[begins].tolist(), low[begins].tolist(), high[ends].tolist())


def _telling_places(words: np.ndarray, ranges: np.ndarray, found: Benchmark):
    """Stretches of texts that may hold an item: (text, item, first word, end word).

    Every place of an item's reach with enough of its telling words lies in one of them.
    """
    at = np.minimum(np.searchsorted(found.telling, words), len(found.telling) - 1)
    hits = np.flatnonzero(found.telling[at] == words)
    first, counts = found.bounds[at[hits]], np.diff(found.bounds)[at[hits]]
    place = np.repeat(hits, counts)
    item = found.holders[np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(len(place))]
    order = np.argsort(item, kind="stable")
    place, item = place[order], item[order]
    text = np.searchsorted(ranges, place, "right") - 1
    last = np.arange(len(place)) + found.least[item] - 1
    inside = last < len(place)
    last = np.minimum(last, len(place) - 1)
    near = np.flatnonzero(inside & (item[last] == item) & (text[last] == text) & (place[last] - place < found.reaches[item]))
    text, item, reach = text[near], item[near], found.reaches[item[near]]
    low = np.maximum(place[last[near]] - reach + 1, ranges[text])
    high = np.minimum(place[near] + reach, ranges[text + 1])
    yield from _joined(text, item, low, high)


def _cosine(item: np.ndarray, place: np.ndarray, weights: np.ndarray, latent: np.ndarray) -> float:
    """The greatest latent cosine between a passage of the item and one of the place."""
    sides = []
    for words in (item, place):
        starts = np.arange(max(1, len(words) - WINDOW + 1))
        sides.append(_passages(words, starts, np.full(len(starts), len(words)), weights, latent))
    return float((sides[0] @ sides[1].T).max())


def _best_place(stretch: np.ndarray, item: int, found: Benchmark) -> tuple[float, int, int, float] | None:
    """Where a stretch of words holds most of an item, if it leaks there: (shared, first word, end word, answer)."""
    own, size, reach = found.words[item], len(found.hashes[item]), int(found.reaches[item])
    needed, answer_size = _needed(size), size - found.answers[item]
    stretch = stretch.tolist()
    held = [i for i, word in enumerate(stretch) if word in own]
    if len(held) < needed or common_subsequence(own, size, [stretch[i] for i in held]).bit_count() < needed:
        return None
    best, end = None, 0
    for begin, start in enumerate(held):  # a leak begins with a word of the item
        while end < len(held) and held[end] < start + reach:
            end += 1
        if end - begin < needed or best and end - begin <= best[0] * size:
            continue  # too few words to be a leak or a better one
        kept = common_subsequence(own, size, [stretch[i] for i in held[begin:end]])
        part, answer = kept.bit_count() / size, (kept >> found.answers[item]).bit_count() / answer_size
        if part >= LEAST_SHARED or part >= REWORDED_SHARED and answer >= LEAST_ANSWER:
            best = max(best or (0,), (part, -start, held[end - 1] + 1, answer))
    return best and (best[0], -best[1], best[2], best[3])


def _search(words: np.ndarray, ranges: np.ndarray, weights: np.ndarray, latent: np.ndarray, found: Benchmark):
    """Leaks in a run of texts: (text, item, first word, end word, cosine, shared, answer, by latent search).

    Rare words are tried only for items that the latent search didn't find in a text.
    """
    if not len(words) or not len(found.ids):
        return
    known = set()
    for text, item, low, high in _latent_places(words, ranges, weights, latent, found):
        if best := _best_place(words[low:high], item, found):
            known.add((text, item))
            yield _leak(text, item, low, best, True, words, ranges, weights, latent, found)
    for text, item, low, high in _telling_places(words, ranges, found):
        if (text, item) not in known and (best := _best_place(words[low:high], item, found)):
            yield _leak(text, item, low, best, False, words, ranges, weights, latent, found)


def _leak(text: int, item: int, low: int, best: tuple, by_latent: bool, words, ranges, weights, latent, found: Benchmark) -> tuple:
    part, start, stop, answer = best
    first = int(ranges[text])
    cosine = _cosine(found.hashes[item], words[low + start:low + stop], weights, latent)
    return text, item, low + start - first, low + stop - first, cosine, part, answer, by_latent


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where texts of ``docs`` (doc_id, text) hold items of ``benchmark`` (item_id, text).

    An item has leaked if 60% of its words stand in a text in the same order, or 45% and with them
    80% of its answer (its last line or sentence), as in a rewording; they may be spread over a
    quarter more words than the item has, and eight. Every passage of the texts is compared with those
    of all items by cosine in the latent space, and the longest common subsequence around near ones
    decides. What that search misses is found too: a leak must have some of the item's rarest words,
    and wherever these stand the same rule decides.

    Null and empty texts hold and leak nothing; rows without an id are reported with a null id.
    Repeated rows are reported each. An empty table on either side gives an empty result. Other
    columns are ignored.

    Returns one row per doc_id and item_id: first_word and end_word of the best place, cosine
    (of its most similar passage of eight words, in a latent space of TF-IDF terms), shared and
    answer (shares of the item's and its answer's words), and by_latent (found by the latent search).
    """
    weights = term_weights(docs)
    latent = latent_terms(docs, weights)
    context = docs.sparkSession.sparkContext
    doc_kind, item_kind = (df.schema[c].dataType.simpleString() for df, c in ((docs, "doc_id"), (benchmark, "item_id")))
    schema = (f"doc_id {doc_kind}, item_id {item_kind}, first_word long, end_word long, cosine double, "
              "shared double, answer double, by_latent boolean")
    item_type = benchmark.select("item_id").limit(0).toArrow().schema.field(0).type
    blocks = benchmark.count() // BLOCK_ITEMS + 1
    result = None
    for block in range(blocks):
        # One block of items fits in every task; a larger benchmark takes more passes over the texts.
        items = (benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
                 .orderBy("item_id", "text").collect())
        shared = context.broadcast((weights, latent, _prepare(items, weights, latent)))

        def search(batches, shared=shared):
            own_weights, own_latent, found = shared.value
            for batch in batches:
                for first, data, offsets in text_chunks(batch.column(1), CHUNK_BYTES):
                    leaks = list(_search(*word_hashes(data, offsets), own_weights, own_latent, found))
                    columns = list(zip(*leaks)) if leaks else [[]] * 8
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([first + t for t in columns[0]], pa.int64())),
                         pa.array([found.ids[i] for i in columns[1]], item_type),
                         *[pa.array(c, pa.int64()) for c in columns[2:4]], *[pa.array(c, pa.float64()) for c in columns[4:7]],
                         pa.array(columns[7], pa.bool_())],
                        ["doc_id", "item_id", "first_word", "end_word", "cosine", "shared", "answer", "by_latent"])

        part = docs.select("doc_id", "text").mapInArrow(search, schema)
        result = part if result is None else result.union(part)
    best = F.max_by(F.struct("first_word", "end_word", "cosine", "shared", "answer", "by_latent"), F.struct("shared", "cosine", -F.col("first_word")))
    return result.groupBy("doc_id", "item_id").agg(best.alias("best")).select("doc_id", "item_id", "best.*")
