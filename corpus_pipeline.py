"""From raw documents to training sequences.

Each stage takes the documents that the one before has kept.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.decontamination import leaks
from sublife.llm.language_id import language, learn
from sublife.llm.packing import packed
from sublife.llm.personal_data import masked
from sublife.llm.set_join import similar_documents
from sublife.llm.storage import sent_if_small, stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognisable language, learned from those that name theirs; a missing ``lang`` is filled in.

    Null texts, texts without a letter and those of some length that fit no language go.
    """
    found = docs.select(F.struct("*").alias("doc"), language(F.col("text"), learn(docs)).alias("found"))
    kept = found.where(~F.col("found.rejected"))
    return kept.select(*(F.coalesce("doc.lang", "found.lang_pred").alias(c) if c == "lang" else F.col("doc")[c].alias(c)
                         for c in docs.columns))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates: sets of 5-word n-grams at least 80 % alike.

    Rows that repeat both doc_id and text count once.  Different texts under one
    doc_id, or without any, are documents of their own and keep their doc_id.
    """
    keyed = _keyed(docs)
    groups = similar_documents(keyed.select(F.col("key").alias("doc_id"), "doc.text"), n=5, percent=80)
    return _without(keyed, groups.where("doc_id <> component_id"))


def unseen_by_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``; repeated, shared and missing ids count as in ``one_of_each``."""
    keyed = _keyed(docs)
    found = leaks(keyed.select(F.col("key").alias("doc_id"), "doc.text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(keyed, found.select("doc_id").distinct())


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data masked and ``n_chars`` counted anew."""
    return masked(docs).withColumn("n_chars", F.length("text").cast("long"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents packed into sequences of 1,024 tokens."""
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def _keyed(docs: DataFrame) -> DataFrame:
    """(doc, key): one row for each doc_id and text, as a struct of all columns with a key of its own.

    The key is doc_id.  Further texts under the same doc_id, and texts without
    one, get a hash of both from 2**62 on, so they usually come last in a group.
    """
    content = F.xxhash64("text")
    shared = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n"), F.min(content).alias("first_text"))
                    .where("n > 1 or doc_id is null").select(F.col("doc_id").alias("id"), "first_text"), "shared-ids")
    rows = docs.select(F.struct("*").alias("doc"))
    if shared.isEmpty():
        return rows.withColumn("key", F.col("doc.doc_id"))
    made = F.shiftrightunsigned(F.xxhash64("doc.doc_id", "doc.text"), 2) + F.lit(2**62)
    several = F.col("doc.doc_id").isNull() | F.col("first_text").isNotNull()
    other = F.col("doc.doc_id").isNull() | (F.xxhash64("doc.text") != F.col("first_text"))
    keyed = rows.join(sent_if_small(shared), F.col("doc.doc_id") == F.col("id"), "left").select(
        "doc", F.when(other, made).otherwise(F.col("doc.doc_id")).alias("key"), several.alias("several"))
    return keyed.where("not several").union(keyed.where("several").dropDuplicates(["key"])).drop("several")


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The documents of ``keyed`` whose key is not among the ``doc_id`` of ``found``."""
    removed = stored(found.select(F.col("doc_id").alias("key")), "removed")
    return keyed.join(sent_if_small(removed), "key", "left_anti").select("doc.*")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("decontamination", unseen_by_benchmark),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
