"""Exact top-k search by inner product with no random access.

Every component has a list of candidates sorted by value. A query reads the lists
from the end that suits its sign and keeps, for each candidate, the least and the
most it can score. It stops when no candidate it has not met can qualify; those
that still can get their final scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 10
SCALE = 1024
# So few that the lists fit into a processor's cache, where a query reads them fastest.
CANDIDATES = 4_096
# Searching a block for this many queries takes several times as long as sorting it.
QUERIES = 128
MOST_TASKS = 100_000
DEPTHS = (1 / 16, 1 / 4, 1 / 2, 3 / 4)
FOUND = "query_id bigint, vec_id bigint, score bigint"


def usable(vector: str = "embedding") -> Column:
    """A vector that has components, each a finite number."""
    column = F.col(vector)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf"))
    return column.isNotNull() & (F.size(column) > 0) & ~F.exists(column, odd)


def scaled(vector: str = "embedding", scale: int = SCALE) -> Column:
    """Each component x as floor(scale * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


class SortedLists:
    """Candidates with their ids in ascending order, and each component's list."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        lists = np.argsort(self.vectors, axis=0, kind="stable").T
        values = np.take_along_axis(self.vectors.T, lists, axis=1).astype(float)
        # Each list from its smallest and from its largest value.
        self.lists = np.stack([lists, lists[:, ::-1]])
        self.values = np.stack([values, values[:, ::-1]])

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """The rows that may be among the best ``k``, found by reading the lists."""
        size, used = len(self.ids), np.flatnonzero(query)
        if size <= k or not len(used):
            return np.arange(size)
        weights = query[used].astype(float)
        # Read in descending order of what a component adds to the score.
        side = (weights > 0).astype(int)
        last = self.values[side, used, -1] * weights
        known, missing, read = np.zeros(size), np.full(size, last.sum()), 0
        met = np.zeros((size, len(used)), np.float32)
        for depth in DEPTHS:
            end = max(k, int(size * depth))
            rows = self.lists[side, used, read:end].ravel()
            added = self.values[side, used, read:end] * weights[:, None]
            known += np.bincount(rows, added.ravel(), size)
            # What is not read yet adds at least the list's last value.
            missing -= np.bincount(rows, np.repeat(last, end - read), size)
            met[rows, np.repeat(np.arange(len(used)), end - read)] = 1
            read = end
            least = np.partition(known + missing, size - k)[size - k]
            next_gains = self.values[side, used, read] * weights
            if next_gains.sum() < least:
                most = known + next_gains.sum() - met @ next_gains
                # Rounding of the sums is far below half a point.
                return np.flatnonzero(most > least - 0.5)
        return np.arange(size)

    def best(self, query: np.ndarray, query_id: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` but the query itself, ties to smaller ids."""
        rows = self.candidates(query, k + 1)
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows] @ query
        chosen = np.argsort(-scores, kind="stable")[:k]
        return self.ids[rows[chosen]], scores[chosen]


def top_products(candidates: DataFrame, queries: DataFrame, k: int = K,
                 block: int = CANDIDATES, query_block: int = QUERIES) -> DataFrame:
    """For each query its ``k`` candidates with the highest inner product:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and an integer array ``vector``. Queries meet the
    candidates block by block, so a task holds one block of each, and each pair of
    blocks passes on k rows for a query. Vectors of different length never meet.
    Of rows with the same id the smallest vector counts; a query never finds its id.
    """
    blocks = max(1, -(-candidates.count() // block))
    query_blocks = max(1, -(-queries.count() // query_block))
    one = lambda rows: rows.where("vec_id IS NOT NULL").groupBy("vec_id").agg(
        F.min("vector").alias("vector"))

    def dealt(rows: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        return (one(rows).withColumn("size", F.size("vector"))
                # Of one type on both sides, or equal blocks would hash to different tasks.
                .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(number)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    def search(block_rows: pd.DataFrame, query_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block_rows) and len(query_rows):
            lists = SortedLists(block_rows["vec_id"].to_numpy(), np.stack(block_rows["vector"]))
            for query_id, query in zip(query_rows["vec_id"], query_rows["vector"]):
                ids, scores = lists.best(query, query_id, k)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame(
            {"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    cell = ["size", "block", "query_block"]
    # A stated number of partitions: the pairs of blocks are small but take long, and
    # Spark would merge them into few tasks by their size.
    tasks = min(blocks * query_blocks, MOST_TASKS)
    met = dealt(candidates, "block", blocks, "query_block", query_blocks).repartition(tasks, *cell)
    asked = dealt(queries, "query_block", query_blocks, "block", blocks).repartition(tasks, *cell)
    found = met.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def top_products_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best inner products for every hundredth embedding, among all."""
    vectors = (spark.read.parquet(f"{root}/embeddings.parquet").where(usable())
               .select("vec_id", scaled().alias("vector")))
    return top_products(vectors, vectors.where("vec_id % 100 = 0"))
