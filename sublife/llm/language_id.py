"""Language identification by compression.

For each language, a sample of its training text becomes a raw-content
dictionary.  A text is compressed with every dictionary; the language whose
dictionary helps most wins.  A narrow margin means that no language fits well.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.storage import bounded_batches, texts

BLOCK_BYTES = 2048
DICTIONARY_BLOCKS = 48
#: Thorough search with short matches: syllables tell languages apart.
SEARCH = {"strategy": zstandard.STRATEGY_BTOPT, "min_match": 3, "write_content_size": False, "write_dict_id": False}
#: Relative margin between the two smallest sizes from which a prediction is certain.
CLEAR_MARGIN = 0.10
REJECT_BELOW = 0.05
#: Texts with fewer bytes of letters are too short to be rejected for a narrow margin.
LEAST_BYTES = 100
_DROPPED = bytes(b for b in range(128) if not chr(b).isalpha() and chr(b) not in " \n")


def learn(labelled: DataFrame, blocks: int = DICTIONARY_BLOCKS) -> dict[str, bytes]:
    """A dictionary of about ``blocks`` blocks of 2 KB for each ``lang`` of ``labelled`` (doc_id, text, lang).

    Blocks are drawn evenly from all texts by a checksum, so the sample's size
    does not depend on the table's.  Rows without text or language teach nothing.
    """
    labelled = texts(labelled, F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sizes = labelled.groupBy("lang").agg(F.sum(F.ceil((F.octet_length("text") + 1) / BLOCK_BYTES)).alias("n")).collect()
    shares = {r["lang"]: blocks / r["n"] for r in sizes}

    def draw(batches):
        for batch in batches:
            found = []
            for doc, text, lang in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "lang")), strict=True):
                for k, block in enumerate(_blocks(text)):
                    mark = zlib.crc32(f"{doc}:{k}".encode())
                    if mark < shares[lang] * 2**32:
                        found.append((lang, mark, block))
            columns = list(zip(*found, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.binary()), strict=True)],
                ["lang", "mark", "block"])

    drawn = labelled.mapInArrow(draw, "lang string, mark long, block binary").collect()
    found: dict[str, bytes] = {}
    for lang, _, block in sorted(map(tuple, drawn)):
        found[lang] = found.get(lang, b"") + bytes(block) + b"\n"
    return found


def language(text: Column, dictionaries: dict[str, bytes]) -> Column:
    """The struct (lang_pred, score, rejected) for a text.

    ``score`` grows with the margin from 0 to 1.  A null text or one without
    letters is ``und`` with score 0.  Ties go to the first language by name.
    Rejected are ``und`` and texts of some length whose margin is too narrow to trust.
    """
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coders = {lang: _coder(content) for lang, content in sorted(dictionaries.items())}
        for batch in batches:
            texts = batch.to_pylist()
            rows = [_classify(text, coders) for text in texts]
            rejected = [lang == "und" or score < REJECT_BELOW and sum(map(len, _blocks(text))) >= LEAST_BYTES
                        for (lang, score), text in zip(rows, texts, strict=True)]
            yield pa.StructArray.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.float64()),
                 pa.array(rejected, pa.bool_())], ["lang_pred", "score", "rejected"])
    # Called nondeterministic so that Spark evaluates it once per text, however many fields are used.
    found = F.arrow_udf(classify, "lang_pred string, score double, rejected boolean").asNondeterministic()
    return found(text)


def identify(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, lang_pred, score, rejected); see ``language``."""
    bounded_batches(docs.sparkSession)
    found = docs.select("doc_id", language(F.col("text").cast("string"), dictionaries).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score", "found.rejected")


def _coder(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=BLOCK_BYTES, dict_size=len(content), **SEARCH)
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(compression_params=settings, dict_data=dictionary)


def _blocks(text: str) -> list[bytes]:
    """The letters and spaces of a text in lower case, in blocks."""
    data = text.lower().encode().translate(None, _DROPPED)
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _classify(text: str | None, coders: dict) -> tuple[str, float]:
    if not coders or not text or not any(map(str.isalpha, text)):
        return "und", 0.0
    blocks = _blocks(text)
    sizes = sorted((sum(len(coder.compress(b)) for b in blocks), lang) for lang, coder in coders.items())
    if len(sizes) == 1:
        return sizes[0][1], 1.0
    margin = (sizes[1][0] - sizes[0][0]) / sizes[1][0]
    return sizes[0][1], min(1.0, margin / CLEAR_MARGIN)


def training_rows(docs: DataFrame) -> DataFrame:
    """Four fifths of ``docs``, chosen by a checksum of doc_id."""
    return docs.where(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from learning."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = identify(docs, learn(training_rows(docs)))
    return found.select("doc_id", (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
                        "lang_pred", "score")
