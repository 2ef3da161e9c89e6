"""Approximate nearest neighbours by learned partitions.

A bounded sample's neighbour graph is cut into partitions of equal size; a small
classifier then learns to name a vector's partition.  It deals out every row,
and sends each query to its most probable partitions, as many as it takes to
reach a share of probability that found enough true neighbours in the sample, and
to hold as many rows as neighbours are asked for.  All rows of those partitions
are compared with the query.

Defined results: vectors that are null, zero, of another width than most, or
hold null or non-finite components take no part; ties go to the smaller id; with
fewer candidates than asked for, all are returned."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from privlake.llm.labelled import sampled_ids
from privlake.session import new_work_dir, read_table

#: Vectors that partitions and classifier are fitted on, about.
SAMPLE_ROWS = 6000

#: Partitions, and rows of one that are compared in one task at most, about.
PARTITIONS, BLOCK_ROWS = 32, 8192

#: Share of the sample's true neighbours that the probed partitions must hold.
RECALL = 0.96

_SLACK = 1e-9


@dataclass(frozen=True)
class Router:
    """Softmax classifier of partitions, and the probability share to probe."""

    weights: np.ndarray
    bias: np.ndarray
    share: float

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        margin = vectors @ self.weights + self.bias
        chance = np.exp(margin - margin.max(axis=1, keepdims=True))
        return chance / chance.sum(axis=1, keepdims=True)

    def homes(self, vectors: np.ndarray) -> np.ndarray:
        """The partition that each vector belongs to."""
        return self.chances(vectors).argmax(axis=1)

    def probes(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """For each vector, its most probable partitions up to the share, and
        further ones until they hold at least so many rows."""
        chance = self.chances(vectors)
        order = np.argsort(-chance, axis=1, kind="stable")
        before = np.take_along_axis(chance, order, axis=1).cumsum(axis=1)
        counts = 1 + ((before < self.share) | (sizes[order].cumsum(axis=1) < least))[:, :-1].sum(axis=1)
        return [row[:n] for row, n in zip(order, counts)]


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The k nearest others of each vector, by inner product."""
    near = np.empty((len(vectors), k), np.int64)
    for first in range(0, len(vectors), 1000):
        likeness = vectors[first:first + 1000] @ vectors.T
        likeness[np.arange(len(likeness)), np.arange(first, first + len(likeness))] = -np.inf
        near[first:first + 1000] = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
    return near


def balanced_cut(vectors: np.ndarray, near: np.ndarray, partitions: int, rounds: int = 12) -> np.ndarray:
    """Partitions of about equal size that cut few edges of the graph: halves
    along main axes to begin with, then each node moves to where most of its
    neighbours are while there is room."""
    part = np.zeros(len(vectors), np.int64)
    groups = [np.arange(len(vectors))]
    while len(groups) < partitions:
        groups.sort(key=len)
        rows = groups.pop()
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        axis = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ axis, kind="stable")]
        groups += [order[:len(order) // 2], order[len(order) // 2:]]
    for number, rows in enumerate(groups):
        part[rows] = number
    room = int(1.1 * len(vectors) / partitions) + 1
    sizes = np.bincount(part, minlength=partitions)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), partitions), np.int32)
        np.add.at(votes, (np.repeat(np.arange(len(near)), near.shape[1]), part[near].ravel()), 1)
        np.add.at(votes, (near.ravel(), np.repeat(part, near.shape[1])), 1)
        gain = votes.max(axis=1) - votes[np.arange(len(part)), part]
        for node in np.argsort(-gain, kind="stable")[:(gain > 0).sum()]:
            to = votes[node].argmax()
            if sizes[to] < room:
                sizes[part[node]] -= 1
                sizes[to] += 1
                part[node] = to
    return part


def fit_router(vectors: np.ndarray, partitions: int = PARTITIONS, k: int = 20, recall: float = RECALL,
               steps: int = 300) -> Router:
    """Cut the sample's graph, learn the partitions, and choose the share."""
    width = vectors.shape[1]
    partitions, k = min(partitions, max(1, len(vectors) // 40)), min(k, len(vectors) - 1)
    if partitions < 2:
        return Router(np.zeros((width, 1)), np.zeros(1), 1.0)
    near = neighbour_graph(vectors, k)
    part = balanced_cut(vectors, near, partitions)
    target = np.eye(partitions)[part]
    scale = np.sqrt((vectors ** 2).sum(axis=1).mean())
    inputs = np.column_stack([vectors / scale, np.ones(len(vectors))])
    weights, speed = np.zeros((width + 1, partitions)), np.zeros((width + 1, partitions))
    for _ in range(steps):
        chance = Router(weights[:-1], weights[-1], 1.0).chances(inputs[:, :-1])
        speed = 0.9 * speed - 4.0 * (inputs.T @ (chance - target) / len(vectors) + 1e-5 * weights)
        weights += speed
    router = Router(weights[:-1] / scale, weights[-1], 1.0)
    chance = router.chances(vectors)
    home = chance.argmax(axis=1)
    order = np.argsort(-chance, axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    before = np.column_stack([np.zeros(len(chance)), np.take_along_axis(chance, order, axis=1).cumsum(axis=1)])
    needed = before[np.repeat(np.arange(len(near)), k), place[np.repeat(np.arange(len(near)), k), home[near].ravel()]]
    return Router(router.weights, router.bias, float(np.quantile(needed, recall)) + _SLACK)


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose ``embedding`` can be compared with others."""
    x = F.col("embedding")
    rows = vectors.where(F.col("vec_id").isNotNull() & x.isNotNull() & (F.size(x) > 0)
                         & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v))
                         & F.exists(x, lambda v: v != 0)).select("vec_id", x.cast("array<double>").alias("embedding"))
    width = rows.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    return rows.where(F.size("embedding") == (width["width"] if width else 0))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def _stacked(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False))


def compare(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest of a block's rows for each query.  A fast product makes a
    short list; what is on it is scored again in one way for all rows, so that
    equal vectors get equal scores and ties can be broken by id."""
    found = []
    if len(rows) and len(queries):
        ids, vectors, asked = rows["vec_id"].to_numpy(), _matrix(rows["embedding"]), _matrix(queries["embedding"])
        sizes = np.linalg.norm(asked, axis=1) * np.linalg.norm(vectors, axis=1).max()
        take = min(k + 1, len(rows))
        for first in range(0, len(queries), 256):
            rough = asked[first:first + 256] @ vectors.T
            least = np.partition(rough, len(rows) - take, axis=1)[:, len(rows) - take]
            for i, (row, low) in enumerate(zip(rough, least), first):
                at = np.flatnonzero(row >= low - _SLACK * sizes[i])
                score = (vectors[at] * asked[i]).sum(axis=1)
                query = queries["query_id"].iat[i]
                order = [x for x in np.lexsort((ids[at], -score)) if ids[at[x]] != query][:k]
                found.append((np.full(len(order), query), ids[at[order]], score[order]))
    query, ids, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0),) * 3
    return pd.DataFrame({"query_id": query.astype(np.int64), "vec_id": ids.astype(np.int64), "score": score})


def nearest(vectors: DataFrame, queries: str, k: int = 20, partitions: int = PARTITIONS) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the k nearest other
    vectors of each row that the condition ``queries`` picks."""
    spark = vectors.sparkSession
    rows = usable(vectors)
    chosen = rows.join(F.broadcast(sampled_ids(rows.select(F.col("vec_id").alias("doc_id")), SAMPLE_ROWS)),
                       F.col("vec_id") == F.col("doc_id"), "left_semi").toPandas().sort_values("vec_id")
    router = fit_router(_matrix(chosen["embedding"]), partitions, k) if len(chosen) else None

    @arrow_udf("int")
    def home(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.homes(_stacked(embeddings)) if len(embeddings) else [], pa.int32())

    work = new_work_dir(spark, "neighbours") + "/placed"
    rows.withColumn("part", home("embedding")).write.parquet(work)
    homes = spark.read.parquet(work)
    count_parts = lambda table: {r["part"]: r["count"] for r in table.groupBy("part").count().collect()}
    row_counts = count_parts(homes)
    sizes = np.array([row_counts.get(p, 0) for p in range(partitions)])

    @arrow_udf("array<int>")
    def route(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.probes(_stacked(embeddings), sizes, k + 1) if len(embeddings) else [], pa.list_(pa.int32()))

    asked = homes.where(queries).select(F.col("vec_id").alias("query_id"), "embedding", F.explode(route("embedding")).alias("part"))
    blocks = lambda counts: {part: -(-n // BLOCK_ROWS) for part, n in counts.items()}
    row_blocks, query_blocks = blocks(row_counts), blocks(count_parts(asked))
    number = lambda counts: F.create_map(*(F.lit(x) for p in range(partitions) for x in (p, counts.get(p, 1))))[F.col("part")]
    every = lambda counts: F.explode(F.sequence(F.lit(0), number(counts) - 1))
    keys = ["part", "row_block", "query_block"]
    homes = (homes.withColumn("row_block", F.pmod(F.xxhash64("vec_id"), number(row_blocks)).cast("int"))
             .withColumn("query_block", every(query_blocks)))
    asked = (asked.withColumn("query_block", F.pmod(F.xxhash64("query_id"), number(query_blocks)).cast("int"))
             .withColumn("row_block", every(row_blocks)))
    found = (homes.groupBy(keys).cogroup(asked.groupBy(keys))
             .applyInPandas(lambda a, b: compare(a, b, k), "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth id."""
    return nearest(read_table(spark, root, "embeddings"), "vec_id % 20 = 0")
