"""Finding benchmark passages in documents, also edited ones.

The CGK random walk turns a word sequence into a longer one: each step writes
the current word and then stays or moves on, by a random bit that depends on
the step and the word.  Sequences at a small edit distance often give embeddings
at a small Hamming distance, so equal samples of a few coordinates reveal
candidates.  Documents are walked from every word; a benchmark item is entered
from each of its words.  Walks can run past the end of a short item, so such items
are cut into one part more than they may have edits: one part is then intact in
every copy, and is looked up as it is.  Candidates are verified by the exact edit
distance between the item and an item-sized window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.storage import texts
from sublife.llm.words import hash_words, mix

REPEATS = 2
STEPS = 12
SAMPLED = 5
#: Shorter items identify nothing once edited, so only their exact word sequence counts.
LEAST_EDITED_WORDS = 5
BLOCK_CHARACTERS = 16 << 20
RESULT = "doc_id long, item_id long, distance long, item_words long, start_word long"
PAD = np.uint64(0)


def leaks(docs: DataFrame, benchmark: DataFrame, tolerance: float = 0.25) -> DataFrame:
    """(doc_id, item_id, distance, item_words, start_word) for each benchmark item found in a document.

    ``distance`` is the least number of word edits that turn the item (item_id,
    text) into a part of the document (doc_id, text), at most ``tolerance`` of
    its words; ``start_word`` is about where that part begins.  Letters A-Z match
    a-z.  Items under five words must occur without an edit; leave items out of
    ``benchmark`` that are too common to identify anything.  Null texts and items
    without words hold nothing.  Repeated document rows repeat their findings, and
    a null doc_id stays null.  The benchmark is sent to the workers in blocks of
    bounded size, one pass over the documents for each.
    """
    docs = texts(docs)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).where("text is not null")
        index = docs.sparkSession.sparkContext.broadcast(Index(part.distinct().toArrow(), tolerance))
        hits = docs.mapInArrow(_search(index, tolerance), RESULT)
        found = hits if found is None else found.union(hits)
    return found


class Index:
    """Sampled walk coordinates of benchmark items, from every word of each, and the parts of short items."""

    def __init__(self, items: pa.Table, tolerance: float):
        items = items.sort_by("item_id").combine_chunks()
        words, starts = hash_words(items.column("text").combine_chunks() if len(items) else pa.array([], pa.string()))
        listed = [(i, a, b) for i, a, b in zip(items.column("item_id").to_pylist(), starts[:-1], starts[1:], strict=True)
                if b > a]
        self.ids = [i for i, _, _ in listed]
        self.items = [words[a:b] for _, a, b in listed]
        owners = np.repeat(np.arange(len(listed)), [b - a for _, a, b in listed])
        places = np.concatenate([np.arange(b - a) for _, a, b in listed]) if listed else np.empty(0, np.int64)
        padded, positions = pad(self.items)
        self.repeats = []
        for seed in range(REPEATS):
            sampled = coordinates(seed)
            levels, keys = [], None
            for keys, ended in walk(padded, positions, seed, sampled):
                # A walk that reaches the item's end is left out; an item of STEPS words has a whole one from its first word.
                levels.append((np.unique(keys[~ended]), ended))
            order = np.argsort(keys, kind="stable") if listed else np.empty(0, np.int64)
            whole = order[~levels[-1][1][order]] if listed else order
            self.repeats.append(([x for x, _ in levels], keys[whole] if listed else np.empty(0, np.uint64),
                                 owners[whole], places[whole]))
        parts: dict[int, list[tuple[int, int, int]]] = {}
        for number, item in enumerate(self.items):
            if len(item) < STEPS:
                cuts = np.linspace(0, len(item), min(len(item), allowed_edits(item, tolerance) + 1) + 1).astype(int)
                for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                    parts.setdefault(int(b - a), []).append((int(runs(item[a:b], b - a)[0]), number, int(a)))
        #: By length: the hashes of parts in order, their items and where they begin.
        self.parts = {length: tuple(np.array(x, t) for x, t in zip(zip(*sorted(found), strict=True), (np.uint64, int, int), strict=True))
                      for length, found in parts.items()}


def allowed_edits(item: np.ndarray, tolerance: float) -> int:
    """How many words of the item may differ."""
    return int(tolerance * len(item)) if len(item) >= LEAST_EDITED_WORDS else 0


def runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from each position that has so many."""
    keys = words
    for k in range(1, length):
        keys = mix(keys[:-1] * np.uint64(3) + words[k:])
    return keys


def pad(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences, each closed by a pad, and the positions of their words."""
    closed = [np.append(s, PAD) for s in sequences]
    words = np.concatenate(closed) if closed else np.empty(0, np.uint64)
    return words, np.flatnonzero(words != PAD)


def coordinates(seed: int) -> list[int]:
    """The sampled steps of one repetition, the first among them."""
    return [0, *sorted(1 + np.random.default_rng(seed).choice(STEPS - 1, SAMPLED - 1, replace=False))]


def walk(words: np.ndarray, at: np.ndarray, seed: int, sampled: list[int]):
    """After each sampled step: the hashed samples of every walk so far, and whether it has reached the end."""
    keys = np.zeros(len(at), np.uint64)
    bits = mix(words + np.uint64(seed + 1))
    at = at.copy()
    for step in range(sampled[-1] + 1):
        now = words[at]
        if step in sampled:
            keys = mix(keys + now)
            yield keys, now == PAD
        at += ((bits[at] >> np.uint64(step)) & np.uint64(1)).astype(np.int64) & (now != PAD)


def _search(index, tolerance: float):
    def search(batches):
        for batch in batches:
            words, starts = hash_words(batch.column("text"))
            ids = batch.column("doc_id").to_pylist()
            documents = [words[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
            rows = [(ids[d], *rest) for d, *rest in find(documents, index.value, tolerance)]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             ["doc_id", "item_id", "distance", "item_words", "start_word"])
    return search


def find(documents: list[np.ndarray], index: Index, tolerance: float):
    """(document number, item id, distance, item words, start word) of each verified item."""
    padded, positions = pad(documents)
    begins = np.concatenate([[0], np.cumsum([len(d) + 1 for d in documents])])
    candidates = set()
    matches = [_matches(padded, positions, seed, *walks) for seed, walks in enumerate(index.repeats)]
    for length, parts in index.parts.items():
        keys = runs(padded, length)
        matches.append(_entries(np.arange(len(keys)), keys, *parts))
    for found in matches:
        for k, item, place in zip(*found, strict=True):
            d = int(np.searchsorted(begins, k, side="right")) - 1
            candidates.add((d, int(item), int(k - begins[d] - place)))
    best: dict[tuple[int, int], tuple[int, int]] = {}
    verified: dict[tuple[int, int], int] = {}
    for d, item, start in sorted(candidates):
        words = index.items[item]
        slack = allowed_edits(words, tolerance)
        if best.get((d, item), (1, 0))[0] == 0:
            continue
        if (d, item) in verified and start - verified[d, item] <= slack // 2:
            continue  # the window of the last one, widened by the slack, covers this start
        verified[d, item] = start
        low = max(0, start - slack)
        window = documents[d][low:start + len(words) + 2 * slack + 1]
        distance = edit_distance(words, window)
        if distance <= slack and distance < best.get((d, item), (len(words), 0))[0]:
            best[d, item] = distance, max(0, start)
    for (d, item), (distance, start) in best.items():
        yield d, index.ids[item], distance, len(index.items[item]), start


def _matches(words, at, seed, levels, keys, owners, places):
    """Positions whose walk agrees with an item's on all samples; walks end at the first sample that no item has."""
    sampled = coordinates(seed)
    start, samples = at, np.zeros(len(at), np.uint64)
    level = 0
    for step in range(sampled[-1] + 1):
        now = words[at]
        if step == sampled[level]:
            samples = mix(samples + now)
            known = levels[level]
            spot = np.searchsorted(known, samples)
            keep = known[np.minimum(spot, len(known) - 1)] == samples if len(known) else np.zeros(len(at), bool)
            start, at, samples, now = start[keep], at[keep], samples[keep], now[keep]
            level += 1
        moves = (mix(now + np.uint64(seed + 1)) >> np.uint64(step)) & np.uint64(1)
        at = at + (moves.astype(np.int64) & (now != PAD))
    return _entries(start, samples, keys, owners, places)


def _entries(start, samples, keys, owners, places):
    """Each start with every entry of the sorted ``keys`` that equals its sample."""
    first, last = np.searchsorted(keys, samples), np.searchsorted(keys, samples, side="right")
    counts = last - first
    entry = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
    return np.repeat(start, counts), owners[entry], places[entry]


def edit_distance(item: np.ndarray, window: np.ndarray) -> int:
    """Least number of word edits between the whole item and any part of the window."""
    steps = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, np.int64)
    for i, word in enumerate(item, 1):
        new = np.minimum(row[1:] + 1, row[:-1] + (window != word))
        row = np.minimum.accumulate(np.concatenate([[i], new]) - steps) + steps
    return int(row.min())


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return leaks(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
