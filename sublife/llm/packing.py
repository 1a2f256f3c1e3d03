"""Packing documents into training sequences along a space-filling curve.

Each text becomes a vector of hashed byte trigrams, projected to a few
dimensions.  The position of that point on a Hilbert curve orders the
documents, so that similar ones stand near each other.  Range partitions of
this order are tokenized and cut into sequences of a fixed length.
"""

from __future__ import annotations

import functools
import json
import os

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.storage import texts
from sublife.llm.words import text_bytes

BUCKETS = 4096
DIMENSIONS = 4
BITS = 12
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "tokens binary")
#: How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def packed(docs: DataFrame, tokenizer: str, length: int = 1024, end: int = 0, control: bool = False) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens, without padding.

    ``docs`` has doc_id and text; other columns are ignored and a null text
    counts as empty, which leaves the ``end`` token alone.  ``tokenizer`` is the
    JSON file of a byte-level BPE.  A document that crosses the end of a
    sequence goes on in the next.  Strings that name a control token, such as an
    end of text, stay plain text unless ``control`` is set.  The last tokens of each range partition fill
    shorter sequences whose lengths are powers of two.

    One row per piece: ``start`` counts the document's tokens before it,
    ``offset`` the sequence's; ``tokens`` holds little-endian unsigned 32-bit ids.
    Equal texts stand together, in the order of doc_id, and may fall into
    several partitions; repeated rows are packed as often as they occur.
    """
    with_key = texts(docs).withColumn("key", F.arrow_udf(curve_position, "long")("text"))
    ordered = with_key.repartitionByRange("key", "doc_id").sortWithinPartitions("key", "doc_id")
    vocabulary = docs.sparkSession.sparkContext.broadcast(_vocabulary(tokenizer, control))
    return ordered.select("doc_id", "text").mapInArrow(_pack(vocabulary, length, end), PIECE_SCHEMA)


@functools.lru_cache(maxsize=1)
def _projection() -> np.ndarray:
    return np.random.default_rng(11).standard_normal((BUCKETS, DIMENSIONS)).astype(np.float32)


def curve_position(column: pa.Array) -> pa.Array:
    """Hilbert position of each text's projected trigram vector; 0 for texts under three bytes."""
    data, offsets = text_bytes(column)
    points = np.zeros((len(column), DIMENSIONS), np.float32)
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        if b - a >= 3:
            x = data[a:b].astype(np.uint16)
            counts = np.bincount((x[:-2] * 961 + x[1:-1] * 31 + x[2:]) % BUCKETS, minlength=BUCKETS)
            weights = np.sqrt(counts, dtype=np.float32)
            points[i] = weights @ _projection() / np.sqrt(np.float32(b - a - 2))
    # The normalised coordinates are near standard normal; their ranks fill the cells evenly.
    cells = (2 ** BITS / (1 + np.exp(-1.7 * points.astype(np.float64)))).astype(np.int64).clip(0, 2 ** BITS - 1)
    return pa.array(hilbert(cells, BITS))


def hilbert(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points (rows) with ``bits`` bits per coordinate."""
    x = points.T.copy()
    n = len(x)
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(n):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    level = 1 << (bits - 1)
    while level > 1:
        flip ^= np.where(x[-1] & level, level - 1, 0)
        level >>= 1
    x ^= flip
    out = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            out = out << 1 | (x[i] >> bit & 1)
    return out


def _vocabulary(path: str, control: bool) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level BPE file, whose merges are in the order of its ids; control strings if wanted."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in plain}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = {t["content"]: t["id"] for t in found["added_tokens"]} if control else {}
    return {bytes(letters[c] for c in token): i for token, i in found["model"]["vocab"].items()
            if token not in special and all(c in letters for c in token)}, special


def _pack(vocabulary, length: int, end: int):
    def pack(batches):
        ranks, special = vocabulary.value
        encode = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special).encode_to_numpy
        number = TaskContext.get().partitionId() << 40
        waiting, filled = [], 0  # the pieces of the open sequence
        rows: list[tuple] = []
        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.append(encode(text.as_py() or "", allowed_special="all", disallowed_special=()), end).astype("<u4")
                start = 0
                while start < len(ids):
                    piece = ids[start:start + length - filled]
                    waiting.append((doc, start, len(ids), piece))
                    start, filled = start + len(piece), filled + len(piece)
                    if filled == length:
                        _emit(rows, waiting, number)
                        number, waiting, filled = number + 1, [], 0
                if len(rows) >= 2048:
                    yield _batch(rows)
                    rows = []
        for size in (1 << b for b in range(filled.bit_length() - 1, -1, -1)):
            if filled & size:
                taken, waiting = _split(waiting, size)
                _emit(rows, taken, number)
                number += 1
        yield _batch(rows)
    return pack


def _split(pieces: list, size: int) -> tuple[list, list]:
    """The first ``size`` tokens of a run of pieces, and the rest."""
    first, rest = [], []
    for doc, start, total, ids in pieces:
        if size:
            first.append((doc, start, total, ids[:size]))
        if len(ids) > size:
            rest.append((doc, start + size, total, ids[size:]))
        size = max(0, size - len(ids))
    return first, rest


def _emit(rows: list, pieces: list, number: int) -> None:
    offset = 0
    for doc, start, total, ids in pieces:
        rows.append((doc, start, len(ids), total, number, offset, ids.tobytes()))
        offset += len(ids)


def _batch(rows: list) -> pa.RecordBatch:
    names = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "tokens"]
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.binary() if name == "tokens" else pa.int64()) for name, c in zip(names, columns, strict=True)], names)


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The pieces of ``documents`` in sequences of 1,024 tokens, each with a checksum of its ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packed(spark.read.parquet(f"{root}/documents.parquet"), path, control=True)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
