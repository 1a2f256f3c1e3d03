"""Nearest neighbours by largest inner product, from a permutation index.

Every vector is represented by its nearest pivots in order.  A block of the index
posts its vectors in one inverted file per pivot, with the pivot's place in each
vector's order.  A query reads the files of its own nearest pivots only and ranks
the block by the footrule distance, the sum of differences of places.  The best
ranked share is compared exactly.

Equal vectors are indexed once, with as many of their ids as a result can need.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sublife.llm.storage import stored
from sublife.llm.vectors import matrix, whole_vectors

#: Pivots are vectors of a sample of the table, each as far as possible from those before it.
PIVOTS, SAMPLED = 512, 4096
#: Nearest pivots under which a vector is posted, and those that a query reads.
POSTED, READ = 256, 64
#: Share of a block that is compared exactly, and the least number of vectors.
COMPARED, LEAST_COMPARED = 0.1, 256
#: Vectors that differ from the query by so few places per pivot are always compared: the order cannot rank near copies.
NEAR_PLACES = 32
#: Vectors and queries that one task holds at once.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 8192


def nearest(vectors: DataFrame, is_query: str, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): up to ``k`` neighbours of each row for which the condition ``is_query`` holds.

    ``vectors`` has vec_id and embedding; the candidates are all its rows but the
    query's own.  Vectors that are null, zero, of another length than most, or hold null
    or infinite components take no part.  Rows that repeat vec_id and vector count
    once; an id with several vectors is a candidate, and a query, with each of them,
    but never its own neighbour.  Ties go to the smaller vec_id.  The share of true
    neighbours found does not fall as the table grows, because each block compares a
    share of its vectors; it is best where vectors have about the same norm.
    """
    # Two independent hashes tell vectors apart.
    marks = {"mark": F.xxhash64("embedding"), "mark2": F.xxhash64(F.lit(1), "embedding")}
    rows = (whole_vectors(vectors).where(F.exists("embedding", lambda c: c != 0)).withColumns(marks)
            .dropDuplicates(["vec_id", "mark", "mark2"]))
    rows = stored(rows.withColumn("is_query", F.expr(is_query)), "vectors")
    # The window keeps k + 1 ids of a vector before the shuffle, however many rows repeat it.
    first = Window.partitionBy("mark", "mark2").orderBy("vec_id")
    kept = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    distinct = stored(kept.groupBy("mark", "mark2").agg(F.first("embedding").alias("embedding"),
                                                        F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct")
    asked = rows.where("is_query").select("vec_id", "mark", "mark2")
    found = _searched(distinct, asked.select("mark", "mark2").distinct(), k + 1)
    # One list per distinct query vector, joined to all queries that share it.
    others = F.slice(F.filter("found", lambda n: n["vec_id"] != F.col("query_id")), 1, k)
    return (asked.withColumnRenamed("vec_id", "query_id").join(found, ["mark", "mark2"])
            .select("query_id", F.posexplode(others).alias("rank", "n"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), "n.vec_id", "n.score"))


def _searched(distinct: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(mark, mark2, found): for each query vector its ``k`` best ids and scores in order."""
    sample = distinct.orderBy("mark", "mark2").select("embedding").limit(SAMPLED).toArrow()
    pivots = spread(matrix(sample.column("embedding").combine_chunks(), np.float64))
    queries = stored(distinct.join(asked, ["mark", "mark2"]).select("mark", "mark2", "embedding"), "queries")
    blocks, query_blocks = (1 + table.count() // size for table, size in ((distinct, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return table.withColumn(own, F.pmod("mark2", F.lit(count)).cast("int")).withColumn(other, every)

    index = dealt(distinct, "block", blocks, "query_block", query_blocks).groupBy("block", "query_block")
    pairs = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy("block", "query_block")
    hits = index.cogroup(pairs).applyInArrow(_search(pivots, k), "mark long, mark2 long, vec_id long, score double")
    best = Window.partitionBy("mark", "mark2").orderBy(F.desc("score"), "vec_id")
    return (hits.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k).groupBy("mark", "mark2")
            .agg(F.sort_array(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found")))


def spread(sample: np.ndarray) -> np.ndarray:
    """Up to ``PIVOTS`` directions of the sample: always the one least like all chosen before.

    Many near copies in the table so give one pivot, not many.
    """
    sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    chosen, likeness = [], np.zeros(len(sample))
    while len(chosen) < min(PIVOTS, len(sample)):
        chosen.append(int(np.argmin(likeness)))
        likeness = sample @ sample[chosen[0]] if len(chosen) == 1 else np.maximum(likeness, sample @ sample[chosen[-1]])
        likeness[chosen] = np.inf
    return sample[chosen]


def _search(pivots: np.ndarray, k: int):
    def search(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        hits = []
        if len(vectors) and len(queries):
            ids = vectors.column("ids").to_pylist()
            # In the order of their first ids, so that ties keep the smallest.
            order = sorted(range(len(ids)), key=lambda i: ids[i][0])
            points = matrix(vectors.column("embedding").combine_chunks(), np.float64)[order]
            asked = matrix(queries.column("embedding").combine_chunks(), np.float64)
            files = inverted_files(points, pivots)
            for number, query in enumerate(asked):
                for place, score in best(query, points, files, pivots, k):
                    hits += [(number, i, score) for i in ids[order[place]]]
        number, vec_id, score = zip(*hits, strict=True) if hits else ((), (), ())
        asked_by = queries.select(["mark", "mark2"]).take(pa.array(number, pa.int64()))
        return asked_by.append_column("vec_id", pa.array(vec_id, pa.int64())).append_column("score", pa.array(score, pa.float64()))
    return search


def inverted_files(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each pivot its place in the order of every point; ``POSTED`` where a point is not posted."""
    order = np.argsort(-(points @ pivots.T), axis=1, kind="stable")[:, :POSTED]
    places = np.full((len(points), len(pivots)), POSTED, np.int16)
    np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None, :], axis=1)
    return np.ascontiguousarray(places.T)


def best(query: np.ndarray, points: np.ndarray, files: np.ndarray, pivots: np.ndarray, k: int) -> list[tuple[int, float]]:
    """Places and scores of the ``k`` best points among those that the footrule ranks first."""
    read = np.argsort(-(pivots @ query), kind="stable")[:READ]
    footrule = np.abs(files[read] - np.arange(len(read), dtype=np.int16)[:, None]).sum(axis=0, dtype=np.int16)
    compared = max(LEAST_COMPARED, int(COMPARED * len(points)))
    if compared < len(points):
        # All points that tie with the last one are compared too.
        last = np.partition(footrule, compared - 1)[compared - 1]
        chosen = np.flatnonzero(footrule <= max(last, NEAR_PLACES * len(read)))
    else:
        chosen = np.arange(len(points))
    scores = np.einsum("ij,j->i", points[chosen], query)
    order = np.argsort(-scores, kind="stable")[:k]
    return list(zip(chosen[order].tolist(), scores[order].tolist(), strict=True))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of ``embeddings`` for every vec_id divisible by 20."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), "vec_id % 20 = 0")
