"""Near duplicates by b-bit MinHash, confirmed on full shingle sets.

Texts whose sets of five-word shingles overlap by 75% or more are linked. Bands of MinHash values
bring likely pairs into common buckets; there the packed low bits of all minima estimate each
pair's similarity by counting equal groups of bits, corrected for chance agreement. What the
estimate cannot rule out is compared on the full sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.scratch import stored
from basketflow.llm.words import mix, shingle_sets, text_chunks, word_hashes

SHINGLE = 5
THRESHOLD = 75          # per cent of the union
ROWS, BANDS = 5, 48     # a pair at the threshold shares no band once in 450,000 times
HASHES = ROWS * BANDS
BITS = 4                # kept of each minimum; 16 fit a 64-bit word
CHANCE = 2.0 ** -BITS
# Four standard errors of the estimate below the threshold.
LEAST_ESTIMATE = THRESHOLD / 100 - 4 * math.sqrt(
    (q := CHANCE + (1 - CHANCE) * THRESHOLD / 100) * (1 - q) / HASHES) / (1 - CHANCE)
BLOCK = 1000            # members of a bucket compared in one piece
GROUP_ROWS = 4000       # rows compared by one call

_rng = np.random.default_rng(75)
_FACTORS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
_BAND_FACTORS = _rng.integers(1, 1 << 63, ROWS, dtype=np.uint64) | np.uint64(1)


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values (one row per non-empty set)."""
    out = np.empty((len(sets), HASHES), np.uint32)
    step = 256
    for first in range(0, len(sets), step):
        own = sets[first:first + step]
        values = (np.concatenate(own) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0] + [len(s) for s in own[:-1]])
        for k in range(HASHES):
            out[first:first + step, k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
    return out


def band_keys(low: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band; the band's number is part of it."""
    grouped = low.reshape(len(low), BANDS, ROWS).astype(np.uint64)
    return mix((grouped * _BAND_FACTORS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def packed(low: np.ndarray) -> np.ndarray:
    """The low bits of every minimum, 16 to a 64-bit word."""
    bits = (mix(low.astype(np.uint64)) & np.uint64(2 ** BITS - 1)).reshape(len(low), -1, 16)
    return np.bitwise_or.reduce(bits << (np.arange(16, dtype=np.uint64) * np.uint64(BITS)), 2)


def estimates(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated similarity of packed signatures, row by row."""
    x = a ^ b
    x |= x >> np.uint64(2)
    x |= x >> np.uint64(1)
    equal = 1 - np.bitwise_count(x & np.uint64(0x1111111111111111)).sum(1) / HASHES
    return (equal - CHANCE) / (1 - CHANCE)


def _fixed(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Equal-length rows of an array as a list column."""
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(values) + 1, dtype=np.int32) * np.int32(values.shape[1])),
        pa.array(values.reshape(-1).view(np.int64), kind))


def _sets_of(texts: pa.Array):
    for first, data, offsets in text_chunks(texts):
        yield first, shingle_sets(*word_hashes(data, offsets), SHINGLE)


def _signatures(batches):
    for batch in batches:
        for first, sets in _sets_of(batch.column(1)):
            sizes = np.array([len(s) for s in sets], np.int64)
            full = sizes > 0
            low = minima([s for s in sets if len(s)]) if full.any() else np.zeros((0, HASHES), np.uint32)
            keys, bits = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), HASHES // 16), np.uint64)
            keys[full], bits[full] = band_keys(low), packed(low)
            sums = np.array([[s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)] for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array(sizes), pa.array(sums[:, 0].view(np.int64)),
                 pa.array(sums[:, 1].copy().view(np.int64)), _fixed(keys, pa.int64()), _fixed(bits, pa.int64())],
                ["doc_id", "n_shingles", "set_1", "set_2", "bands", "bits"])


def _shingles(batches):
    for batch in batches:
        for first, sets in _sets_of(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(first, len(sets)), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["doc_id", "shingles"])


def _likely_pairs(table: pa.Table):
    """Pairs of a bucket's rows that the estimate leaves possible, one distance at a time.

    Yields the rows' positions (earlier, later) and the estimates; rows are in order of tile and id.
    """
    tile, part = table["tile"].to_numpy(), table["part"].to_numpy()
    bits = table["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(tile), -1)
    at = np.arange(len(tile))
    for distance in range(1, len(tile)):
        at = at[:-1] if at[-1] + distance >= len(tile) else at
        at = at[tile[at] == tile[at + distance]]
        if not len(at):
            return
        # A tile of two different blocks compares only across them.
        pairs = at[(part[at] < 0) | (part[at] != part[at + distance])]
        guess = estimates(bits[pairs], bits[pairs + distance])
        likely = guess >= LEAST_ESTIMATE
        yield pairs[likely], pairs[likely] + distance, guess[likely]


def _nearest(table: pa.Table) -> pa.Table:
    """Each row's most similar other row in its bucket."""
    table = table.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    ids = table["doc_id"].to_numpy()
    best, partner = np.zeros(len(ids)), np.full(len(ids), -1)
    for a, b, guess in _likely_pairs(table):
        for one, other in ((a, b), (b, a)):
            better = guess > best[one]
            best[one[better]], partner[one[better]] = guess[better], other[better]
    found = partner >= 0
    ends = ids[found], ids[partner[found]]
    return pa.table({"a": np.minimum(*ends), "b": np.maximum(*ends)})


def _open_pairs(table: pa.Table) -> pa.Table:
    """Rows with the likely partners that no link has joined them to yet, and those partners."""
    table = table.sort_by([("tile", "ascending"), ("doc_id", "ascending")])
    ids, component, group = (table[c].to_numpy() for c in ("doc_id", "component", "piece"))
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b, _ in _likely_pairs(table):
        apart = component[a] != component[b]
        left.append(ids[a[apart]])
        right.append(ids[b[apart]])
    pairs = np.unique(np.stack([np.concatenate(left), np.concatenate(right)], 1), axis=0)
    owners = np.unique(pairs)
    bounds = np.searchsorted(pairs[:, 0], np.append(owners, np.iinfo(np.int64).max)).astype(np.int32)
    return pa.table({"piece": np.full(len(owners), group[0]), "doc_id": owners,
                     "partners": pa.ListArray.from_arrays(pa.array(bounds), pa.array(pairs[:, 1].copy()))})


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets overlap by the threshold or more."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if 100 * len(small) < THRESHOLD * len(large):
        return False
    common = int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
    return 100 * common >= THRESHOLD * (len(a) + len(b) - common)


def _confirmed(table: pa.Table) -> pa.Table:
    """The links among the rows of one piece."""
    ids = table["doc_id"].to_pylist()
    sets = {i: np.frombuffer(s, np.uint64) for i, s in zip(ids, table["shingles"].to_pylist())}
    links = [(i, j) for i, partners in zip(ids, table["partners"].to_pylist()) for j in partners
             if similar(sets[i], sets[j])]
    return pa.table({"a": pa.array([i for i, _ in links], pa.int64()), "b": pa.array([j for _, j in links], pa.int64())})


def _confirmed_rows(batches):
    for batch in batches:
        a, b = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        linked = [similar(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)) for x, y in zip(a, b)]
        yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))


def _bucket_rows(classes: DataFrame) -> DataFrame:
    """Rows to compare: every bucket of two or more, cut into tiles of bounded size."""
    keys = classes.select("doc_id", F.explode("bands").alias("key"))
    shared = stored(keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
                    .withColumn("blocks", F.ceil(F.col("members") / BLOCK).cast("int")))
    total = shared.agg(F.sum(F.col("members") * F.col("blocks"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        keys.join(shared, "key").withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("tile", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")))
        .withColumn("inner", F.col("block") == F.col("other"))
        .select("doc_id", "tile", F.when(F.col("inner"), -1).otherwise(F.col("block")).alias("part"),
                F.pmod("tile", F.lit(total // GROUP_ROWS + 1)).alias("piece"))
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near duplicates among ``docs`` (integer doc_id, text, any other columns).

    A text's set holds its distinct runs of five words (its whole word sequence if it has fewer);
    two texts are linked when 100 times their common shingles reach 75 times the union. A text
    without words, or null, has an empty set and is linked with nothing. A row without a doc_id
    joins only a group of equal sets; rows that repeat a doc_id share its group. An empty table
    gives an empty result.

    Texts with equal sets are one class and compared once. In each bucket every class is first
    checked against the one most similar to it, which joins most groups by as many checks as
    members; afterwards only likely pairs that are still in different groups are checked, inside
    the pieces that hold their sets. So a large group never becomes a table of all its pairs, and
    no likely pair is left out.

    Returns doc_id, n_shingles, component_id (smallest doc_id reachable over links, itself
    included), kept (doc_id = component_id).
    """
    signed = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _signatures, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>, bits array<long>"))
    same_set = ["n_shingles", "set_1", "set_2"]
    first = signed.where("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classes = signed.join(first.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    rows = stored(_bucket_rows(classes).join(classes.select("doc_id", "bits"), "doc_id"))
    nearest = stored(rows.groupBy("piece").applyInArrow(_nearest, "a long, b long").distinct())
    involved = nearest.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored(docs.select(F.col("doc_id").cast("long"), "text").join(involved, "doc_id", "left_semi")
                  .mapInArrow(_shingles, "doc_id long, shingles binary"))
    links = stored(
        nearest.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        .select("a", "b", "set_a", "set_b").mapInArrow(_confirmed_rows, "a long, b long"))

    groups = connected_components(links).withColumnRenamed("id", "doc_id")
    labelled = (rows.join(involved, "doc_id", "left_semi").join(groups, "doc_id", "left")
                .withColumn("component", F.coalesce("component", "doc_id")))
    still_open = labelled.groupBy("piece").applyInArrow(_open_pairs, "piece long, doc_id long, partners array<long>")
    more = still_open.join(sets, "doc_id").groupBy("piece").applyInArrow(_confirmed, "a long, b long")
    groups = connected_components(links.union(more)).select(F.col("id").alias("class_id"), "component")

    return (
        signed.select("doc_id", *same_set).join(first, same_set, "left").join(groups, "class_id", "left")
        .withColumn("component_id", F.coalesce("component", "class_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )
