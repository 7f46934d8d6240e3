"""Token counts of whole texts under a byte-level BPE vocabulary.

Texts are cut into pre-tokens, and the pairs of many pre-tokens are merged at once: each step
finds every sequence's lowest-ranked pair with array operations and merges it everywhere in that
sequence. Only the number of symbols that survive is needed, never their ids.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern that byte-level BPE vocabularies of this family are trained with.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# The same cuts at white space only; a piece is looked up whole before it is cut further.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PIECE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
MOST_CACHED = 1_000_000
NEVER = np.int64(1) << 40


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the vocabulary file at ``path`` defines them.

    The strings of added tokens count as one token where they occur in a text.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if spec["model"]["type"] != "BPE" or spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["normalizer"] \
                or spec["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} has added tokens that depend on their surroundings")
        contents = sorted((t["content"] for t in added), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, contents))) if contents else None
        ids = spec["model"]["vocab"]
        letters = _byte_letters()
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = ids[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        pairs = np.array([(ids[a] << 32) | ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = pairs[order], order.astype(np.int64)
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        self.cache: dict[str, int] = {}

    def _ranks_of(self, pairs: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at], NEVER)

    def surviving_symbols(self, sequences: list[bytes]) -> np.ndarray:
        """How many symbols each (non-empty) byte sequence has after all merges."""
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        symbols = self.byte_ids[np.frombuffer(b"".join(sequences), np.uint8)]
        owner = np.repeat(np.arange(len(sequences)), lengths)
        counts = lengths.copy()
        while len(symbols) > 1:
            ranks = self._ranks_of((symbols[:-1] << 32) | symbols[1:])
            ranks[owner[:-1] != owner[1:]] = NEVER
            ranks = np.append(ranks, NEVER)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.minimum.reduceat(ranks, starts)
            sizes = np.diff(np.append(starts, len(symbols)))
            counts[owner[starts]] = sizes
            active = np.repeat(lowest < NEVER, sizes)
            hits = np.flatnonzero((ranks == np.repeat(lowest, sizes)) & active)
            if not len(hits):
                break
            # In a run of overlapping hits (a a a), every second one merges, from the left.
            new_run = np.append(True, (np.diff(hits) > 1) | (owner[hits[1:]] != owner[hits[:-1]]))
            run_start = hits[new_run][np.cumsum(new_run) - 1]
            hits = hits[(hits - run_start) % 2 == 0]
            symbols[hits] = self.merged[ranks[hits]]
            active[hits + 1] = False
            symbols, owner = symbols[active], owner[active]  # finished sequences leave
        if len(symbols) == 1:
            counts[owner[0]] = 1
        return counts

    def _learn(self, pieces: list[str]) -> None:
        parts = [PRE_TOKEN.findall(p) for p in pieces]
        counts = self.surviving_symbols([t.encode() for p in parts for t in p])
        ends = np.cumsum([len(p) for p in parts])
        sums = np.append(0, np.cumsum(counts))
        self.cache.update(zip(pieces, (sums[ends] - sums[np.append(0, ends[:-1])]).tolist()))

    def count(self, texts: Iterable[str]) -> list[int]:
        """The number of tokens of each text."""
        added, cut = [], []
        for text in texts:
            plain = self.added.split(text) if self.added else [text]
            added.append(len(plain) - 1)
            cut.append([piece for part in plain for piece in PIECE.findall(part)])
        if len(self.cache) > MOST_CACHED:
            self.cache.clear()
        unknown = set().union(*cut).difference(self.cache)
        if unknown:
            self._learn(list(unknown))
        known = self.cache.__getitem__
        return [n + sum(map(known, pieces)) for n, pieces in zip(added, cut)]


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def _text_runs(texts: list[str], most_chars: int = 1 << 20) -> Iterator[list[str]]:
    run, size = [], 0
    for text in texts:
        if run and size + len(text) > most_chars:
            yield run
            run, size = [], 0
        run.append(text)
        size += len(text)
    if run:
        yield run


def token_counts(docs: DataFrame, vocabulary: str | None = None, limit: int = 1024) -> DataFrame:
    """Tokens and UTF-8 bytes of every text in ``docs`` (doc_id, text, any other columns).

    ``vocabulary`` is the path of a byte-level BPE file that every executor can open; it defaults
    to byte_bpe_50k.json in the folder that TOKENIZER_DIR names. A null text counts as empty and
    has 0 tokens. Rows with equal ids or texts are counted each on its own. An empty table gives
    an empty result.

    Returns doc_id, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).
    """
    def count(batches):
        counter = _counter(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        for batch in batches:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            tokens = np.array([n for run in _text_runs(texts) for n in counter.count(run)], np.int64)
            sizes = [len(t.encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(tokens), pa.array(tokens > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
