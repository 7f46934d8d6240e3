"""Near-duplicate vectors by product quantisation: coarse lists, residual codes, exact cosines at the end."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketflow.llm.components import connected_components
from basketflow.llm.scratch import stored

SUB_DIMS = 8          # components that one code stands for
CODES = 256           # so that a code is one byte
SAMPLE = 16_384       # vectors that the lists and codes are fitted on
TILE = 2_048          # vectors on either side of one comparison
SLACK = 1e-6          # for rounding in single precision and in bounds


@dataclass
class Index:
    """Coarse centres and codes for vectors of one length; ``link`` is the widest angle of a link."""

    centres: np.ndarray
    codebooks: np.ndarray
    link: float

    def lists(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The list of every unit vector, and its cosine to all centres."""
        cosines = units @ self.centres.T
        return cosines.argmax(axis=1), cosines

    def encode(self, units: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of what remains beyond the centre, and how far they are off."""
        rest = _split(units - self.centres[home])
        codes = np.stack([_nearest(rest[:, s], book) for s, book in enumerate(self.codebooks)], axis=1)
        coded = np.stack([book[codes[:, s]] for s, book in enumerate(self.codebooks)], axis=1)
        return codes.astype(np.uint8), np.sqrt(np.square(rest - coded).sum(axis=(1, 2)))

    def distances(self, units: np.ndarray, place: int, codes: np.ndarray) -> np.ndarray:
        """Distance of every unit vector to every coded one of a list, added up from tables per sub-space."""
        rest = _split(units - self.centres[place])
        total = np.zeros((len(units), len(codes)), dtype=np.float32)
        for s, book in enumerate(self.codebooks):
            table = np.square(rest[:, s, None] - book).sum(axis=2, dtype=np.float32)
            total += table[:, codes[:, s]]
        return np.sqrt(total)


def _split(rows: np.ndarray) -> np.ndarray:
    """Rows cut into sub-spaces of ``SUB_DIMS`` components, the last one filled up with zeros."""
    missing = -rows.shape[1] % SUB_DIMS
    return np.pad(rows, ((0, 0), (0, missing))).reshape(len(rows), -1, SUB_DIMS)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (np.square(centres).sum(axis=1) / 2 - rows @ centres.T).argmin(axis=1)


def _units(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _means(rows: np.ndarray, centres: np.ndarray, rounds: int = 5) -> np.ndarray:
    """Centres moved to the mean of the rows around them."""
    for _ in range(rounds):
        home = _nearest(rows, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, rows)
        counts = np.bincount(home, minlength=len(centres))[:, None]
        centres = np.where(counts > 0, sums / np.maximum(counts, 1), centres)
    return centres


def fit_index(units: np.ndarray, vectors: int, least: float) -> Index:
    """Lists and codes for ``vectors`` vectors, of which ``units`` is a sample scaled to length 1.

    Where many vectors lie close together their mean becomes a centre of its own, so that a large
    group of near copies fills the core of one list. The other centres are means of what remains.
    """
    link = math.acos(least)
    lists = max(1, min(round(math.sqrt(vectors) / 4), len(units) // 16))
    open_rows = np.ones(len(units), dtype=bool)
    near = np.concatenate([(part @ units.T >= least).sum(axis=1) for part in np.array_split(units, len(units) // 512 + 1)])
    centres = []
    for row in np.argsort(-near, kind="stable"):
        if near[row] < max(8, len(units) / (8 * lists)):
            break
        if open_rows[row]:
            around = units @ units[row] >= least
            centres.append(units[around].mean(axis=0))
            open_rows &= ~around
    rest = units[open_rows]
    if len(rest):
        centres.extend(_means(rest, rest[:: math.ceil(len(rest) / lists)]))
    found = np.array(centres)
    found = _units(found[np.abs(found).max(axis=1) > SLACK]) if (np.abs(found) > SLACK).any() else units[:1]
    index = Index(found, np.empty(0), link)
    remains = _split(units - found[index.lists(units)[0]])
    index.codebooks = np.stack([_means(remains[:, s], remains[:: math.ceil(len(remains) / CODES), s]) for s in range(remains.shape[1])])
    return index


def _vectors(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column)).reshape(len(column), -1)


def _packed(vectors: DataFrame) -> DataFrame:
    """Every row's vec_id and its vector as the bytes of doubles; null where it can link with nothing."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column("embedding").to_pylist():
                row = np.array(vector or [], dtype=np.float64) + 0.0  # nulls become NaN, -0 becomes 0
                packed.append(row.tobytes() if np.isfinite(row).all() and row.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(packed, pa.binary())], ["vec_id", "vector"])

    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    return rows.mapInArrow(run, rows.select("vec_id", F.lit(None).cast("binary").alias("vector")).schema)


def _fitted(nodes: DataFrame, least: float) -> dict[int, Index]:
    """An index for every length of vector. Each is fitted in a task, on ``SAMPLE`` vectors or so."""
    sizes = nodes.groupBy("size").count()
    sample = nodes.join(F.broadcast(sizes), "size").where(
        F.pmod(F.xxhash64("vector"), F.lit(1 << 30)) < F.lit(float(SAMPLE << 30)) / F.col("count"))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("vector")
        index = fit_index(_units(_vectors(rows["vector"])), int(rows["count"].iloc[0]), least)
        return pd.DataFrame({"size": [rows["size"].iloc[0]], "centres": [index.centres.tobytes()],
                             "codebooks": [index.codebooks.tobytes()]})

    found = sample.select("size", "count", "vector").groupBy("size").applyInPandas(
        fit, "size int, centres binary, codebooks binary").collect()
    return {row["size"]: Index(np.frombuffer(row.centres).reshape(-1, row["size"] // 8),
                               np.frombuffer(row.codebooks).reshape(-(-row["size"] // (8 * SUB_DIMS)), -1, SUB_DIMS),
                               math.acos(least)) for row in found}


PLACED = "node long, weight long, vector binary, size int, home int, part int, core boolean, member boolean, codes binary, off double, tried array<int>"


def _placed(nodes: DataFrame, indexes: dict[int, Index]) -> DataFrame:
    """Every vector as a member of its list, and once more for each part of a list that it is compared with.

    The core of a list holds the vectors within half a link's angle of its centre: they are all linked
    with one another. Of two linked vectors in different lists at least one lies within half a link's
    length of the plane between the two centres; that one looks into the other's list. A core is
    worth a look only from within one and a half angles of its centre.
    """
    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby("size"):
                index = indexes[size]
                units = _units(_vectors(rows["vector"]))
                home, cosines = index.lists(units)
                codes, off = index.encode(units, home)
                everyone = np.arange(len(rows))
                core = cosines[everyone, home] >= math.cos(index.link / 2) + SLACK
                apart = np.sqrt(np.maximum(2 - 2 * index.centres @ index.centres.T, 0))[home]
                looks = cosines[everyone, home][:, None] - cosines <= math.sin(index.link / 2) * apart + SLACK
                looks[everyone, home] = False
                tried = [np.flatnonzero(row).astype(np.int32) for row in looks]
                looks[everyone, home] = ~core
                near_core = cosines >= math.cos(min(1.5 * index.link, math.pi)) - SLACK
                base = rows[["node", "weight", "vector", "size"]].assign(
                    home=home.astype(np.int32), codes=None, off=0.0, tried=tried)
                yield base.assign(part=base["home"], core=core, member=True, codes=[c.tobytes() for c in codes], off=off)[COLUMNS]
                for to_core in (False, True):
                    row, part = np.nonzero(looks & near_core if to_core else looks)
                    yield base.iloc[row].assign(part=part.astype(np.int32), core=to_core, member=False)[COLUMNS]

    return nodes.mapInPandas(run, PLACED)


COLUMNS = [c.split()[0] for c in PLACED.split(", ")]


def _groups(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest row that each of ``count`` rows is connected with, given the ends of all links."""
    lowest = np.arange(count)
    while True:
        before = lowest.copy()
        least = np.minimum(lowest[left], lowest[right])
        np.minimum.at(lowest, left, least)
        np.minimum.at(lowest, right, least)
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def _compare(index: Index, members: pd.DataFrame, seekers: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between the members of one part of a list and the vectors that look into it."""
    place = int(members["part"].iloc[0])
    inside, outside = _units(_vectors(members["vector"])), _units(_vectors(seekers["vector"]))
    codes = np.frombuffer(b"".join(members["codes"]), dtype=np.uint8).reshape(len(members), -1)
    # The true distance is at least the coded one less what the code is off.
    reach = math.sqrt(2 - 2 * least) + SLACK
    s, m = np.nonzero(index.distances(outside, place, codes) * (1 - SLACK) - members["off"].to_numpy() <= reach)
    node_m, node_s = members["node"].to_numpy(), seekers["node"].to_numpy()
    home = seekers["home"].to_numpy()
    # Two that look into each other's list are counted once, in the list with the larger number; two of
    # the same part, where the member's node is larger.
    back = np.concatenate([[-1], *(i * len(index.centres) + t for i, t in enumerate(members["tried"]))])
    own = home[s] == place
    both_ways = np.isin(m * len(index.centres) + home[s], back)
    keep = np.where(own, bool(members["core"].iloc[0]) | (node_s[s] < node_m[m]), ~both_ways | (home[s] < place))
    s, m = s[keep], m[keep]
    linked = np.concatenate([np.einsum("ij,ij->i", outside[a], inside[b]) >= least for a, b in zip(
        np.array_split(s, len(s) // 65_536 + 1), np.array_split(m, len(m) // 65_536 + 1), strict=True)])
    s, m = s[linked], m[linked]
    nodes = np.concatenate([node_m, node_s])
    weights = np.concatenate([np.bincount(m, seekers["weight"].to_numpy()[s], len(members)),
                              np.bincount(s, members["weight"].to_numpy()[m], len(seekers))])
    lowest = _groups(len(nodes), m, s + len(members))
    found = np.flatnonzero(weights)
    return pd.DataFrame({"node": nodes[found], "links": weights[found].astype(np.int64), "other": nodes[lowest[found]]})


def _links(placed: DataFrame, indexes: dict[int, Index], least: float) -> DataFrame:
    """For every vector with links how many it has, in parts, and one that it is connected with.

    Large lists are cut into tiles: every block of members meets every block of vectors that look.
    """
    key = ["size", "part", "core"]
    blocks = placed.groupBy(*key).agg(F.ceil(F.count_if("member") / TILE).alias("member_blocks"),
                                      F.ceil(F.count_if(~F.col("member")) / TILE).alias("seeker_blocks"))
    # Two rows per list at most.
    tiles = placed.join(F.broadcast(blocks.where("member_blocks > 0 AND seeker_blocks > 0")), key).withColumn(
        "own_block", F.expr("pmod(xxhash64(node), if(member, member_blocks, seeker_blocks))"),
    ).withColumn("other_block", F.expr("explode(sequence(0L, if(member, seeker_blocks, member_blocks) - 1))"))
    tiles = tiles.select(*COLUMNS, F.expr("if(member, own_block, other_block)").alias("a"),
                         F.expr("if(member, other_block, own_block)").alias("b"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        members, seekers = rows[rows["member"]], rows[~rows["member"]]
        if members.empty or seekers.empty:
            return pd.DataFrame({"node": [], "links": [], "other": []})
        return _compare(indexes[int(rows["size"].iloc[0])], members, seekers, least)

    return tiles.groupBy(*key, "a", "b").applyInPandas(run, "node long, links long, other long")


def similar_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """Groups of vectors in ``vectors`` (vec_id, embedding) that links of cosine ``least`` or more connect.

    Vectors that are null, empty or all zero, or hold a null, infinite or NaN component, link with
    nothing; neither do vectors of different lengths. Equal vectors are compared once and count as
    often as they occur. Rows without a vec_id count as links but can't name a group; rows that
    repeat one are vectors of their own. Other columns are ignored; an empty table gives an empty result.

    The index is fitted on a sample of about 16,384 vectors and holds every vector. No link is lost:
    lists are chosen by a bound that holds for every pair, and codes only exclude what their known
    error allows. Vectors close to the centre of a list are all linked and are counted, not compared.

    Returns vec_id, n_links, component_id (the smallest vec_id of the group) and kept.
    """
    rows = _packed(vectors).withColumn("digest", F.sha2("vector", 256))
    nodes = stored(rows.where("vector IS NOT NULL").groupBy("digest").agg(
        F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("vec_id").alias("vec_id"),
    ).select(F.monotonically_increasing_id().alias("node"), "*", F.length("vector").alias("size")))
    indexes = _fitted(nodes, least)
    placed = stored(_placed(nodes.select("node", "weight", "vector", "size"), indexes))

    cores = placed.where("member AND core").select("node", "weight", "size", "part")
    # One row per list.
    totals = cores.groupBy("size", "part").agg(F.sum("weight").alias("total"), F.min("node").alias("other"))
    in_cores = cores.join(F.broadcast(totals), ["size", "part"]).select(
        "node", (F.col("total") - F.col("weight")).alias("links"), "other")
    links = stored(in_cores.union(_links(placed, indexes, least)).groupBy("node", "other").agg(F.sum("links").alias("links")))
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    found = nodes.select("node", "digest", "weight", "vec_id").join(
        links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left",
    ).join(groups.withColumnRenamed("id", "node"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = found.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    named = found.join(names, "component").select(
        "digest", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), "component_id", "weight")
    return _joined(rows.select("vec_id", "digest"), named).select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        F.when(F.col("digest").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def _joined(rows: DataFrame, named: DataFrame, share: int = 1_000) -> DataFrame:
    """``rows`` with what ``named`` says of their digest.

    Digests with more than one in ``share`` of all rows number fewer than ``share``, so these are
    broadcast; no task gets more than that part of the rows by any other digest.
    """
    total = named.agg(F.sum("weight")).first()[0] or 0
    often = F.col("weight") > total / share
    columns = [F.col(c).alias(f"often_{c}") for c in ("digest", "n_links", "component_id")]
    marked = rows.join(F.broadcast(named.where(often).select(*columns)), F.col("digest") == F.col("often_digest"), "left")
    rare = marked.where("often_digest IS NULL").select("vec_id", "digest").join(named.where(~often).drop("weight"), "digest", "left")
    return marked.where("often_digest IS NOT NULL").select(
        "vec_id", "digest", F.col("often_n_links").alias("n_links"), F.col("often_component_id").alias("component_id"),
    ).union(rare.select("vec_id", "digest", "n_links", "component_id"))
