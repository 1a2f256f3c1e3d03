"""A language model whose counts sit in log-frequency Bloom filters.

Counts are quantised on a logarithmic scale.  An n-gram with level q is in the
filter as (n-gram, 1) to (n-gram, q); a reader probes rising levels until one is
missing.  One filter holds all words, another all word pairs.  Every shard is as
large as its entries need, so the rate of false positives does not grow with the
input.  Both filters go to the workers in blocks of bounded size, one pass over the
texts for each; a vocabulary of up to about 60 million words fits one block.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.storage import stored, texts
from sublife.llm.words import hash_words, mix

BASE = 1.3
BITS_PER_ENTRY = 10
PROBES = 5
#: About so many counted n-grams go to one shard.
SHARD_GRAMS = 1 << 19
BLOCK_BYTES = 128 << 20
PAIRS_AT_ONCE = 1 << 21
#: Words with at least this share of all tokens are counted exactly on the workers, so there are at most so many.
FREQUENT_WORDS = 1 << 20
#: Share of the pair's own probability in the mixture.
PAIR_WEIGHT = 0.99
END = np.uint64(0x2545F4914F6CDD1D)
DEALT = "shard int, grams binary, times binary"
SCORES = "doc_id long, n_tokens long, n_known long, logs double, score double"


def level_of(count: np.ndarray) -> np.ndarray:
    """Quantised count: 1 for one occurrence, then a step for each factor of ``BASE``."""
    return 1 + np.floor(np.log(count) / np.log(BASE) + 1e-9).astype(np.int64)


def count_at(level: np.ndarray) -> np.ndarray:
    """The count that a level stands for; 0 for level 0."""
    return np.where(level > 1, np.power(BASE, level - 0.5), level).astype(np.float64)


class CountFilter:
    """Approximate counts of 64-bit keys, for a range of shards; a key's leading bits name its shard."""

    def __init__(self, first: int, shards: list[bytes], shift: int):
        self.first, self.shift = np.uint64(first), np.uint64(shift)
        self.sizes = np.array([len(s) for s in shards], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bits = np.frombuffer(b"".join(shards), np.uint8)

    def is_last(self) -> bool:
        """Whether no shards come after those held here."""
        return int(self.first) + len(self.sizes) == 1 << 64 - int(self.shift)

    def covers(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key's shard is among those held here."""
        return (keys >> self.shift) - self.first < np.uint64(len(self.sizes))

    def level(self, keys: np.ndarray) -> np.ndarray:
        levels, alive = np.zeros(len(keys), np.int64), np.arange(len(keys))
        shard = ((keys >> self.shift) - self.first).astype(np.int64)
        begins, sizes = self.begins[shard], self.sizes[shard] * 8
        level = 0
        while len(alive):
            level += 1
            held = np.ones(len(alive), bool)
            for place in places(keys, level, sizes):
                held &= (self.bits[begins + (place >> 3)] >> (place & 7) & 1).astype(bool)
            alive, keys, begins, sizes = alive[held], keys[held], begins[held], sizes[held]
            levels[alive] = level
        return levels


def places(keys: np.ndarray, level: int, sizes: np.ndarray | int):
    """The bits that stand for (key, level) within shards of ``sizes`` bits."""
    first = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
    second = mix(first) | np.uint64(1)
    sizes = np.asarray(sizes, np.uint64)
    for k in range(PROBES):
        yield (((first + np.uint64(k) * second) >> np.uint64(32)) * sizes >> np.uint64(32)).astype(np.int64)


def _tokens(batches, columns: list[str]):
    """Of each batch: some columns as arrays, the tokens with an end after each text, and where texts begin."""
    for part in batches:
        words, starts = hash_words(part.column("text"))
        tokens = np.insert(words, starts[1:], END)
        yield [part.column(c).to_numpy(zero_copy_only=False) for c in columns], tokens, starts + np.arange(len(starts))


def _word_levels(singles: CountFilter, words: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """``levels`` with those of the words that ``singles`` covers filled in."""
    here = np.flatnonzero(singles.covers(words))
    levels = levels.astype(np.int64)
    levels[here] = singles.level(words[here])
    return levels


def _add_levels(singles):
    """Notes each token's level, one byte each, where its word is in this block of the words' filter."""
    def add(batches):
        for part in batches:
            for (found,), tokens, starts in _tokens([part], ["levels"]):
                words, at, which = np.unique(tokens, return_index=True, return_inverse=True)
                levels = _word_levels(singles.value, words, _noted(found, len(tokens))[at]).astype(np.uint8)[which]
                noted = pa.Array.from_buffers(pa.binary(), len(found), [
                    None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(levels)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text"), noted], ["doc_id", "text", "levels"])
    return add


def _noted(found: np.ndarray, size: int) -> np.ndarray:
    """The levels noted so far for all tokens of a batch; none are noted before the first block."""
    return np.frombuffer(b"".join(found), np.uint8) if any(found) else np.zeros(size, np.uint8)


def _count_words(batches):
    for (train,), tokens, starts in _tokens(batches, ["train"]):
        taught = np.repeat(train, np.diff(starts))
        words, which = np.unique(tokens, return_inverse=True)
        yield pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(np.bincount(which, taught, len(words)).astype(np.int64)),
             pa.array(np.bincount(which, minlength=len(words)))], ["word", "trained", "total"])


def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mix(left * np.uint64(3) + right)


def _pairs(tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Of each token: the pair that it makes with the one before; a text's first token follows an end."""
    before = np.roll(tokens, 1)
    before[starts[:-1]] = END
    return _pair(before, tokens)


def _count_pairs(shift: int):
    def count(batches):
        waiting, size = [], 0
        for (train,), tokens, starts in _tokens(batches, ["train"]):
            waiting.append(_pairs(tokens, starts)[np.repeat(train, np.diff(starts))])
            size += len(waiting[-1])
            if size >= PAIRS_AT_ONCE:
                yield _dealt(*np.unique(np.concatenate(waiting), return_counts=True), shift)
                waiting, size = [], 0
        if size:
            yield _dealt(*np.unique(np.concatenate(waiting), return_counts=True), shift)
    return count


def _deal_words(shift: int):
    def deal(batches):
        for part in batches:
            words, times = (part.column(c).to_numpy() for c in ("word", "trained"))
            order = np.argsort(words.view(np.uint64))
            yield _dealt(words.view(np.uint64)[order], times[order], shift)
    return deal


def _dealt(keys: np.ndarray, times: np.ndarray, shift: int) -> pa.RecordBatch:
    """Sorted keys and their counts, packed into one row for each shard."""
    shards = keys >> np.uint64(shift)
    at = np.flatnonzero(np.diff(shards, prepend=~shards[:1]))
    ends = pa.py_buffer((np.append(at, len(keys)) * 8).astype(np.int32))
    grams, times = (pa.Array.from_buffers(pa.binary(), len(at), [None, ends, pa.py_buffer(np.ascontiguousarray(x))])
                    for x in (keys, times.astype(np.int64)))
    return pa.RecordBatch.from_arrays([pa.array(shards[at].astype(np.int32)), grams, times], ["shard", "grams", "times"])


def _within(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _build_shard(table: pa.Table) -> pa.Table:
    keys = np.frombuffer(b"".join(table.column("grams").to_pylist()), np.uint64)
    times = np.frombuffer(b"".join(table.column("times").to_pylist()), np.int64)
    order = np.argsort(keys)
    keys = keys[order]
    at = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
    keys, levels = keys[at], level_of(np.add.reduceat(times[order], at))
    size = 1 + int(levels.sum()) * BITS_PER_ENTRY // 8
    bits = np.zeros(size * 8, bool)
    for level in range(1, int(levels.max()) + 1):
        keys, levels = keys[levels >= level], levels[levels >= level]
        for place in places(keys, level, size * 8):
            bits[place] = True
    return pa.table({"shard": table.column("shard")[:1], "size": pa.array([size], pa.int32()),
                     "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})


def _shift(grams: int) -> int:
    """How far to shift a key for its shard, when so many n-grams are counted."""
    return 64 - max(1, (grams // SHARD_GRAMS).bit_length())


def build_filters(dealt: DataFrame, shift: int, most: int | None = None):
    """The filters of n-grams dealt to shards: one, or several of at most ``most`` bytes or one shard each."""
    filled = stored(dealt.groupBy("shard").applyInArrow(_build_shard, "shard int, size int, bits binary"), "filter")
    sizes = np.ones(1 << 64 - shift, np.int64)
    for row in filled.select("shard", "size").collect():
        sizes[row["shard"]] = row["size"]
    first = 0
    while first < len(sizes):
        fit = int(np.searchsorted(np.cumsum(sizes[first:]), most, side="right")) if most else len(sizes)
        last = min(len(sizes), first + max(1, fit))
        shards = [b"\0"] * (last - first)
        found = filled.where(F.col("shard").between(first, last - 1)).select("shard", "bits").toArrow()
        for number, content in zip(found.column("shard").to_pylist(), found.column("bits"), strict=True):
            shards[number - first] = content.as_buffer()
        yield CountFilter(first, shards, shift)
        first = last


def scored(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Scores of every text of ``docs`` (doc_id, text, train), learned from the rows where ``train`` is true.

    A token is a word, or the end of a text; a null text has its end alone.
    ``score`` is the log10 probability under the filters' model: a word after one
    seen in training mixes the pair's share with the word's own share, others have
    their own share.  ``base_score`` uses exact counts with one added to each.
    Also returns n_tokens, n_known (tokens seen in training) and train_tokens.
    Every row is scored on its own, also where a doc_id repeats or is null; a null
    ``train`` counts as false.  Workers hold at most ``block_bytes`` of each filter at
    once, or one shard; the scores do not depend on it.
    """
    docs = texts(docs, F.coalesce("train", F.lit(False)).alias("train"))
    if docs.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").isEmpty():
        return _scored(docs, block_bytes)
    # Rows without an id of their own are told apart by their place in a stored copy.
    rows = stored(docs.withColumn("row", F.monotonically_increasing_id()), "rows")
    found = _scored(rows.select(F.col("row").alias("doc_id"), "text", "train"), block_bytes).withColumnRenamed("doc_id", "row")
    return rows.select("row", "doc_id").join(found, "row").drop("row")


def _scored(docs: DataFrame, block_bytes: int) -> DataFrame:
    """The scores of ``scored`` where every doc_id is unique."""
    spark = docs.sparkSession
    counts = stored(docs.mapInArrow(_count_words, "word long, trained long, total long")
                    .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("total").alias("total")), "words")
    tokens, distinct, total = counts.agg(
        F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0), F.coalesce(F.sum("total"), F.lit(0))).first()
    frequent = counts.where(F.col("total") * FREQUENT_WORDS >= total).toArrow()
    keys, exact = frequent.column("word").to_numpy().view(np.uint64), frequent.column("trained").to_numpy()
    order = np.argsort(keys)
    keys, exact = keys[order], exact[order]
    table = spark.sparkContext.broadcast((keys, exact))

    shift = _shift(distinct)
    dealt = counts.where("trained > 0").select("word", "trained").mapInArrow(_deal_words(shift), DEALT)
    read = docs.select("doc_id", "text", F.lit(b"").alias("levels"))
    for singles in build_filters(dealt, shift, block_bytes):
        if not singles.is_last():
            block = spark.sparkContext.broadcast(singles)
            read = stored(read.mapInArrow(_add_levels(block), read.schema), "word-levels")
            block.destroy()
    model = spark.sparkContext.broadcast((singles, tokens, distinct))
    shift = _shift(tokens)
    parts = []
    for block in build_filters(docs.mapInArrow(_count_pairs(shift), DEALT), shift, block_bytes):
        pairs = spark.sparkContext.broadcast(block)
        parts.append(stored(read.mapInArrow(_score(model, pairs, None if parts else table), SCORES), "scores"))
        pairs.destroy()
    own = parts[0] if len(parts) == 1 else reduce(DataFrame.union, parts).groupBy("doc_id").agg(
        *(F.sum(c).alias(c) for c in parts[0].columns[1:]))
    rare = docs.mapInArrow(_rare_words(table), "doc_id long, word long, times long").join(counts, "word")
    rare = rare.groupBy("doc_id").agg(F.sum(F.col("times") * F.log10(F.col("trained") + 1)).alias("rare_logs"),
                                      F.sum(F.when(F.col("trained") > 0, F.col("times")).otherwise(0)).alias("rare_known"))
    floor = float(np.log10(tokens + distinct + 1))
    return own.join(rare, "doc_id", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) - F.col("n_tokens") * floor).alias("base_score"), "score")


def _rare_words(table):
    def rare(batches):
        keys, _ = table.value
        for (ids,), tokens, starts in _tokens(batches, ["doc_id"]):
            left = ~_within(keys, tokens)
            owners, words = np.repeat(np.arange(len(ids)), np.diff(starts))[left], tokens[left]
            order = np.lexsort((words, owners))
            owners, words = owners[order], words[order]
            new = np.ones(len(words), bool)
            new[1:] = (words[1:] != words[:-1]) | (owners[1:] != owners[:-1])
            at = np.flatnonzero(new)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[owners[at]], pa.int64()), pa.array(words[at].view(np.int64)),
                 pa.array(np.diff(np.append(at, len(words))))], ["doc_id", "word", "times"])
    return rare


def _score(model, block, table):
    """Sums over the tokens whose pairs are in ``block``; with ``table``, also those that need no pairs."""
    def score(batches):
        singles, total, distinct = model.value
        for (ids, noted), tokens, starts in _tokens(batches, ["doc_id", "levels"]):
            words, at, which = np.unique(tokens, return_index=True, return_inverse=True)
            count = count_at(_word_levels(singles, words, _noted(noted, len(tokens))[at]))
            before = np.roll(which, 1)
            before[starts[:-1]] = np.searchsorted(words, END)
            pairs = _pairs(tokens, starts)
            here = np.flatnonzero(block.value.covers(pairs))
            pairs, pair = np.unique(pairs[here], return_inverse=True)
            seen, base = count_at(block.value.level(pairs))[pair], count[before[here]]
            own = ((count + 1) / (total + distinct + 1))[which[here]]
            mixed = (1 - PAIR_WEIGHT) * own + PAIR_WEIGHT * seen / np.maximum(np.maximum(base, seen), 1)
            logs = np.zeros(len(tokens))
            logs[here] = np.log10(np.minimum(np.where(base > 0, mixed, own), 1.0))
            sums = [np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64), np.zeros(len(ids))]
            if table:
                keys, exact = table.value
                at = np.minimum(np.searchsorted(keys, words), max(len(keys) - 1, 0))
                trained = np.where(keys[at] == words, exact[at], 0) if len(keys) else np.zeros(len(words))
                sums = [np.diff(starts), np.add.reduceat((trained > 0).astype(np.int64)[which], starts[:-1]),
                        np.add.reduceat(np.log10(trained + 1.0)[which], starts[:-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), *map(pa.array, sums), pa.array(np.add.reduceat(logs, starts[:-1]))],
                ["doc_id", "n_tokens", "n_known", "logs", "score"])
    return score


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of all ``documents``; a seventh of them, chosen by a checksum of doc_id, is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = scored(docs.withColumn("train", ~held))
    return found.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
