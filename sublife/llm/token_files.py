"""Token ids in Parquet files that can be read in part.

Rows are documents in ascending order of doc_id.  The token list is dictionary
encoded, counts and keys are delta encoded; row groups and pages are small and
carry indexes, so readers fetch the counts of all documents, or the tokens of a
few, without touching the rest.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sublife.llm.storage import scratch_path, texts
from sublife.llm.words import BYTES, hash_spans, text_bytes, word_spans

FILE_SCHEMA = "doc_id long, part int, part_start long, n_tokens long, tokens array<int>"
ROW_GROUP_BYTES = 16 << 20
PAGE_BYTES = 64 << 10
#: Bounds on what a Python worker remembers: 64 MB of slots and 64 MB of ids.
WORD_SLOTS = 1 << 22
IDS_KEPT = 1 << 24
#: The library's results take about a kilobyte a word until their ids are read.
WORDS_AT_ONCE = 4096


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, control: bool = False) -> None:
    """Encode every text of ``docs`` (doc_id, text) and write one row per document to ``path``.

    ``tokenizer`` is a JSON file of the tokenizers library that drops white space.
    ``end`` closes each document; a null text counts as empty.  Other columns
    are ignored, repeated rows are written as often as they occur.  Strings that
    name a control token stay plain text unless ``control`` is set.
    """
    ordered = (texts(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    with open(tokenizer, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    (ordered.mapInArrow(_encode(model, end, control, path), FILE_SCHEMA).write
     .option("parquet.block.size", ROW_GROUP_BYTES)
     .option("parquet.page.size", PAGE_BYTES)
     .option("parquet.dictionary.page.size", 1 << 20)
     .option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.enable.dictionary", "true")
     .option("parquet.enable.dictionary#doc_id", "false")
     .option("parquet.enable.dictionary#part_start", "false")
     .option("parquet.enable.dictionary#n_tokens", "false")
     .option("compression", "zstd").parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, tokens) from files of ``write_tokens``.

    ``start`` counts the ids of all documents before this one.  It comes from
    the counts alone, one row per file; the token column is read only if used.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    return (files.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"))


def _encode(model, end: int, control: bool, path: str):
    def encode(batches):
        words = word_encoder(model.value, end, control, path)
        part, total = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, counts = words.encode(batch.column("text"))
            offsets = np.concatenate([[0], np.cumsum(counts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(counts), part, np.int32)), pa.array(offsets[:-1] + total),
                 pa.array(counts), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))],
                ["doc_id", "part", "part_start", "n_tokens", "tokens"])
            total += int(offsets[-1])
    return encode


@functools.lru_cache(maxsize=1)
def word_encoder(model: str, end: int, control: bool, path: str) -> WordEncoder:
    """The encoder of a tokenizer's JSON text; a Python worker keeps it, and the words it knows, for all tasks that write to ``path``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(Tokenizer.from_str(model), end, control)


class WordEncoder:
    """Encodes texts word by word and keeps the ids of words it has met.

    It fits tokenizers that never join text across white space.  A word is known
    by its 64-bit hash, which has one possible slot.  The first word keeps the
    slot, so frequent words stay; others are encoded again when they return.
    """

    def __init__(self, tokenizer: Tokenizer, end: int, control: bool = False):
        self.tokenizer = tokenizer
        self.tokenizer.encode_special_tokens = not control
        self.end = end
        self._forget()

    def _forget(self) -> None:
        self.hashes = np.zeros(WORD_SLOTS, np.uint64)
        self.firsts, self.sizes = np.zeros(WORD_SLOTS, np.int32), np.zeros(WORD_SLOTS, np.int32)
        self.ids = np.array([self.end], np.int32)  # slots point to their words' ids in here

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in order, the end id after each row, and each row's number of ids; null is empty."""
        if len(self.ids) > IDS_KEPT:
            self._forget()
        data, offsets = text_bytes(column)
        begins, stops, rows = word_spans(data, offsets)
        hashes = hash_spans(data, begins, stops, BYTES)
        slots = (hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
        firsts, sizes = self.firsts[slots], self.sizes[slots]
        missing = np.flatnonzero((self.hashes[slots] != hashes) | (sizes == 0))
        _, new, which = np.unique(hashes[missing], return_index=True, return_inverse=True)
        new = missing[new]
        new_firsts, new_sizes = self._learn([data[a:b].tobytes().decode() for a, b in zip(begins[new], stops[new], strict=True)])
        firsts[missing], sizes[missing] = new_firsts[which], new_sizes[which]
        free = self.sizes[slots[new]] == 0
        at = slots[new[free]]
        self.hashes[at], self.firsts[at], self.sizes[at] = hashes[new[free]], new_firsts[free], new_sizes[free]

        firsts, sizes = np.insert(firsts, rows[1:], 0), np.insert(sizes, rows[1:], 1)
        totals = np.cumsum(sizes, dtype=np.int64)
        places = np.repeat(firsts - totals + sizes, sizes) + np.arange(sizes.sum())
        return self.ids[places], np.diff(totals[rows[1:] + np.arange(len(column))], prepend=0)

    def _learn(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids of each word begin in ``ids``, and how many they are."""
        found = [e.ids for at in range(0, len(words), WORDS_AT_ONCE)
                 for e in self.tokenizer.encode_batch_fast(words[at:at + WORDS_AT_ONCE], add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        firsts = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(itertools.chain.from_iterable(found), np.int32, int(sizes.sum()))])
        return firsts, sizes


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of each document's ids, read back from token files of ``documents``."""
    path = scratch_path(spark, "tokens")
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_tokens(spark.read.parquet(f"{root}/documents.parquet"), path, model, end=2, control=True)
    return read_tokens(spark, path).mapInArrow(
        _checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _checksums(batches):
    for batch in batches:
        lists = batch.column("tokens")
        offsets = lists.offsets.to_numpy()
        ids = lists.values.to_numpy().astype("<u4")
        sums = [zlib.crc32(ids[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sums, pa.int64())],
                                         ["doc_id", "start", "n_tokens", "ids_crc32"])
