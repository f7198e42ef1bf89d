"""Exact top-k search by inner product, skipping candidates with a table of pivot distances.

An extra coordinate turns inner products into distances: with M the largest
norm, x' = (x, sqrt(M^2 - |x|^2)) and q' = (q, 0) have
|q' - x'|^2 = |q|^2 + M^2 - 2 q.x. Each vector's distances to a fixed set of
pivots are computed once; by the triangle inequality the largest difference to
the query's own pivot distances bounds |q' - x'| from below, and so q.x from
above. Candidates are evaluated in the order of that bound until no remaining
one can enter the top k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from riskloom.llm.tables import read_table
from riskloom.session import ensure_package_on_executors

PIVOTS = 24
CANDIDATE_BLOCK = 8192
QUERY_BLOCK = 4096


def as_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors are filled up with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def lifted(vectors: np.ndarray, largest: float) -> np.ndarray:
    """Vectors with the extra coordinate that gives all of them the largest norm."""
    rest = np.sqrt(np.maximum(largest - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  pivots: np.ndarray, largest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best vectors of one block: query ids, vector ids and exact scores.

    ``ids`` are sorted, so that ties go to the smaller id. The bound order is
    kept between steps of growing size; within a step all are evaluated.
    """
    table = distances(lifted(vectors, largest), pivots).T.astype(np.float32).copy()
    own = distances(np.column_stack([queries, np.zeros(len(queries))]), pivots).astype(np.float32)
    steps = [s for s in (4 * k + 1, 32 * k, 128 * k) if s < len(ids)]
    slack = 0.5 + 1e-5 * largest
    found = []
    for q, q_id, near in zip(queries, query_ids, own, strict=True):
        bound = np.abs(table[0] - near[0])
        for row, d in zip(table[1:], near[1:], strict=True):
            np.maximum(bound, np.abs(row - d), out=bound)
        order = np.argpartition(bound, steps) if steps else np.arange(len(ids))
        top, scores = np.empty(0, np.int64), np.empty(0)
        for start, stop in zip([0, *steps], [*steps, len(ids)], strict=True):
            step = order[start:stop]
            if len(top) == k:
                possible = (q @ q + largest - bound[step].astype(float) ** 2) / 2 + slack + 1e-5 * (q @ q)
                step = step[possible >= scores[-1]]
                if not len(step):
                    break
            step = step[ids[step] != q_id]
            top, scores = np.concatenate([top, step]), np.concatenate([scores, vectors[step] @ q])
            if len(top) > k:
                keep = scores >= np.partition(scores, -k)[-k]
                top, scores = top[keep], scores[keep]
            first = np.lexsort((top, -scores))[:k]
            top, scores = top[first], scores[first]
        found.append((np.full(len(top), q_id), ids[top], scores))
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Each query's k vectors with the highest inner product: query_id, rank, vec_id, score.

    Both tables hold vec_id and vector (an array of integers whose products
    stay below 2^53). A query's own id is no candidate; ties go to the smaller
    id; fewer than k candidates are all returned. Null vectors and vectors with
    null components take no part; shorter vectors count as filled up with
    zeros; repeated rows each take part; empty tables give no rows. Queries
    meet candidates block by block, so a task holds one block of each.
    """
    ensure_package_on_executors(vectors.sparkSession)
    whole = "vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    vectors, queries = (t.where(whole).select("vec_id", "vector") for t in (vectors, queries))
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    facts = vectors.agg(F.count("*").alias("n"), F.max(norm).alias("largest"), F.max(F.size("vector")).alias("width")).first()
    asked = queries.agg(F.count("*").alias("n"), F.max(F.size("vector")).alias("width")).first()
    schema = "query_id long, vec_id long, score long"
    if not facts.n or not asked.n:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, largest = max(facts.width, asked.width), facts.largest
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toArrow()
    pivots = lifted(as_matrix(chosen.column("vector"), width), largest)
    groups, blocks = -(-facts.n // CANDIDATE_BLOCK), -(-asked.n // QUERY_BLOCK)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n_own))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        right = right.sort_by("vec_id")
        found = best_of_block(
            as_matrix(left.column("vector"), width), left.column("vec_id").to_numpy(),
            as_matrix(right.column("vector"), width), right.column("vec_id").to_numpy(), pivots, largest, k)
        return pa.table([pa.array(c.astype(np.int64)) for c in found], ["query_id", "vec_id", "score"])

    pairs = dealt(queries, "b", blocks, "g", groups).groupBy("g", "b").cogroup(
        dealt(vectors, "g", groups, "b", blocks).groupBy("g", "b")).applyInArrow(search, schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar embeddings of every twentieth embedding, on components in steps of 1/64."""
    table = read_table(spark, data_dir, "embeddings")
    finite = "embedding IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))"
    vectors = table.where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"))
