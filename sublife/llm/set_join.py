"""Similarity join of documents on word n-grams, by vertical partitioning.

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  The result is exact.

1. Each document becomes a set of hashed n-grams.  Documents with equal sets
   are one *class*; only classes are compared.
2. A class can only link if enough of its n-grams also occur elsewhere.  This is
   tested on the first n-grams of each set in hash order, so most documents
   leave here without their full sets ever being moved.
3. The n-grams of the remaining classes get a global order, rarest first.
   Linked classes must share one of their first few n-grams, which gathers them
   into candidate groups.  A long chain of neighbours would be one such group; it
   is compared by single common n-grams instead where that takes fewer pairs.
4. In each group the global order is cut into fragments.  The overlaps of all
   pairs are counted in each fragment separately and summed per pair.  Groups of
   any size are dealt out as pairs of bounded blocks.
5. Links become connected components, named by their smallest document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sublife.llm.components import connected_components
from sublife.llm.storage import sent_if_small, stored, texts
from sublife.llm.words import hash_words, mix, shingles

BLOCK_CLASSES = 1024
FRAGMENT_GRAMS = 4096


def similar_documents(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest ``doc_id`` reachable over links, its own
    included.  Texts without words (null, empty, only white space) have no
    n-grams and link with nothing; a text of fewer than ``n`` words has its whole
    word sequence as its only n-gram.  Other columns are ignored.
    """
    docs = texts(docs)
    heads = stored(docs.mapInArrow(_heads(n, percent), "doc_id long, n long, class long, head array<long>"), "heads")
    classes = heads.where("n > 0").groupBy("class", "n").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    suspects = stored(_suspects(heads, classes, percent), "suspects")
    sets = stored(docs.join(sent_if_small(suspects), docs.doc_id == suspects.first_id, "left_semi")
                  .mapInArrow(_sets(n), "doc_id long, n long, grams array<long>"), "sets")
    merged = connected_components(_links(sets, _dealt(_groups(_rare_grams(sets, percent))), percent))
    named = (classes.join(merged, classes.first_id == merged.node, "left")
             .select("class", "n", F.coalesce("component", "first_id").alias("component_id")))
    return (heads.select("doc_id", "n", "class").join(named, ["class", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _heads(n: int, percent: int):
    def heads(batches):
        for batch in batches:
            sets = shingles(*hash_words(batch.column("text")), n)
            sizes = np.array([len(s) for s in sets], np.int64)
            needed = -(-percent * sizes // 100)
            keep = np.minimum(sizes, sizes - needed + 1 + sizes // 20)
            with np.errstate(over="ignore"):
                marks = np.array([np.bitwise_xor.reduce(mix(s)) + np.add.reduce(s) for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(marks.view(np.int64)),
                 _lists([s[:k] for s, k in zip(sets, keep, strict=True)])], ["doc_id", "n", "class", "head"])
    return heads


def _sets(n: int):
    def sets(batches):
        for batch in batches:
            found = shingles(*hash_words(batch.column("text")), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in found], pa.int64()), _lists(found)],
                ["doc_id", "n", "grams"])
    return sets


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.zeros(len(arrays) + 1, np.int32)
    np.cumsum([len(a) for a in arrays], out=offsets[1:])
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _suspects(heads: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """First documents of the classes whose heads hold enough n-grams that other classes have too.

    A head keeps the first ``n - ceil(t n) + k`` n-grams in hash order, with
    ``k = 1 + n // 20``.  The heads of linked sets share at least the smaller
    ``k`` of the two, and the partner has at least ``ceil(t n)`` n-grams.
    """
    grams = heads.select("class", "n", F.explode("head").alias("gram"))
    shared = (grams.groupBy("gram").agg(F.min("class").alias("a"), F.max("class").alias("b"))
              .where("a <> b").select("gram"))
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / 20)
    return (grams.join(shared, "gram").groupBy("class", "n").agg(F.count("*").alias("found"))
            .join(classes, ["class", "n"]).where(F.col("found") >= least * F.col("copies")).select("first_id"))


def _rare_grams(sets: DataFrame, percent: int) -> DataFrame:
    """(doc_id, gram): the rarest n-grams of each set, of which linked sets have one in common."""
    grams = sets.select("doc_id", "n", F.explode("grams").alias("gram"))
    counts = grams.groupBy("gram").agg(F.count("*").alias("sets")).where("sets > 1")
    ranked = (grams.join(counts, "gram").groupBy("doc_id", "n")
              .agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("common")))
    # N-grams of one set alone come first in the order, so they use up the prefix.
    left = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - (F.col("n") - F.size("common"))
    return stored(ranked.where(left > 0).select(
        "doc_id", F.explode(F.slice("common.gram", F.lit(1), left.cast("int"))).alias("gram")), "rare")


def _groups(rare: DataFrame) -> DataFrame:
    """(component, gram, doc_id, members): groups such that any two sets with a common rare n-gram share one.

    A group is a connected component of such sets (``gram`` is 0), or, where this
    makes fewer pairs, the sets of one n-gram within a component of several blocks.
    """
    hubs = rare.groupBy("gram").agg(F.min("doc_id").alias("hub"))
    edges = rare.join(hubs, "gram").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
    found = connected_components(edges)
    sizes = stored(found.groupBy("component").agg(F.count("*").alias("members")).where("members > 1"), "sizes")
    found = found.join(sizes, "component").select("component", F.lit(0).cast("long").alias("gram"),
                                                  F.col("node").alias("doc_id"), "members")
    large = F.col("members") > BLOCK_CLASSES
    if sizes.where(large).isEmpty():
        return found
    posts = stored(found.where(large).drop("gram").join(rare, "doc_id"), "posts")
    marks = [F.bit_xor(F.xxhash64(F.lit(seed), "doc_id")).alias(f"mark{seed}") for seed in (1, 2)]
    sharing = posts.groupBy("component", "members", "gram").agg(F.count("*").alias("sharing"), *marks).where("sharing > 1")
    # Many n-grams are common to exactly the same sets; one of them is enough.
    sharing = sharing.groupBy("component", "members", "sharing", "mark1", "mark2").agg(F.min("gram").alias("gram"))
    pairs = sharing.groupBy("component", "members").agg(F.sum(F.col("sharing").cast("double") ** 2).alias("pairs"))
    split = stored(pairs.where(F.col("pairs") < F.col("members").cast("double") ** 2).select("component"), "split")
    single = sharing.join(split, "component").select("component", "gram", "sharing")
    return found.join(split, "component", "left_anti").union(
        posts.join(single, ["component", "gram"]).select("component", "gram", "doc_id", "sharing"))


def _dealt(groups: DataFrame) -> DataFrame:
    """(component, gram, low, high, doc_id): each group as pairs of blocks of about ``BLOCK_CLASSES`` sets."""
    placed = (groups.withColumn("blocks", F.ceil(F.col("members") / BLOCK_CLASSES))
              .withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks")))
    # Each block meets every other once; a single block meets itself.
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return dealt.select("component", "gram", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                        "doc_id")


def _links(sets: DataFrame, dealt: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between sets that the links inside their pair of blocks connect."""
    return (dealt.join(sets.select("doc_id", "grams"), "doc_id").groupBy("component", "gram", "low", "high")
            .applyInArrow(_overlaps(percent), "a long, b long"))


def _overlaps(percent: int):
    def overlaps(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        lists = table.column("grams").combine_chunks()
        lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
        sizes = np.diff(lists.offsets.to_numpy())
        owners = np.repeat(np.arange(len(ids)), sizes)
        _, places, counts = np.unique(lists.flatten().to_numpy(), return_inverse=True, return_counts=True)
        order = np.empty(len(counts), np.int64)
        order[np.argsort(counts, kind="stable")] = np.arange(len(counts))
        places, alone = order[places], int((counts == 1).sum())
        common = np.zeros((len(ids), len(ids)), np.float32)
        by_place = np.argsort(places, kind="stable")
        cuts = np.searchsorted(places[by_place], np.arange(alone, len(counts) + FRAGMENT_GRAMS, FRAGMENT_GRAMS))
        for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
            rows, inverse = np.unique(owners[by_place[a:b]], return_inverse=True)
            fragment = np.zeros((len(rows), FRAGMENT_GRAMS), np.float32)
            fragment[inverse, places[by_place[a:b]] - alone - k * FRAGMENT_GRAMS] = 1
            common[np.ix_(rows, rows)] += fragment @ fragment.T
        linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
        roots = np.arange(len(ids))
        while True:
            lower = np.where(linked, roots[None, :], len(ids)).min(axis=1)
            lower = np.minimum(lower, roots)
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
        return pa.table({"a": pa.array(ids, pa.int64()), "b": pa.array(ids[roots], pa.int64())})
    return overlaps


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of ``documents`` whose sets of 4-word n-grams are at least 85 % alike."""
    return similar_documents(spark.read.parquet(f"{root}/documents.parquet"), n=4, percent=85)
