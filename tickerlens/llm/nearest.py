"""Approximate nearest neighbours over a neighbour graph.

The graph is built by NN-descent: a neighbour of a neighbour is likely a neighbour, so
the nodes that link to the same node meet there and keep the nearest they find. Queries
walk the graph greedily towards the vectors nearest to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.top_products import usable
from tickerlens.session import shared_dir

K = 10
GRAPH_NEIGHBOURS = 20
SEARCHED = 96
FIRST_ORDERS = 16
FIRST_BLOCK = 2_048
MEETING = 256
LEAST_GAIN = 0.003
LINKS = "array<struct<distance: float, other: bigint>>"
FOUND = f"node bigint, links {LINKS}"


def _nearest_in_block(ids: np.ndarray, vectors: np.ndarray, k: int) -> pa.RecordBatch:
    """Links of each vector to its ``k`` nearest others in a small block."""
    k = min(k, len(ids) - 1)
    squares = (vectors ** 2).sum(axis=1)
    distances = squares[:, None] + squares - 2 * vectors @ vectors.T
    np.fill_diagonal(distances, np.inf)
    chosen = np.argpartition(distances, k - 1, axis=1)[:, :k]
    # Taken from the differences, a pair's distance is the same wherever it meets.
    exact = np.sqrt(((vectors[chosen] - vectors[:, None]) ** 2).sum(axis=2, dtype=np.float32))
    links = pa.StructArray.from_arrays([pa.array(exact.ravel()), pa.array(ids[chosen].ravel())],
                                       ["distance", "other"])
    offsets = pa.array(np.arange(0, chosen.size + 1, k, dtype=np.int32))
    return pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(offsets, links)],
                                      ["node", "links"])


def _compared(rows: DataFrame, group: str | None, size: int, k: int) -> DataFrame:
    """Links found among neighbouring rows (``node``, ``vector``), at most ``size`` at a
    time and, with ``group``, only among rows that agree in it."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, vectors = [np.zeros(0, np.int64)] * 2 + [None]
        for batch in batches:
            flat = batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1)
            vectors = flat if vectors is None else np.concatenate([vectors, flat])
            ids = np.concatenate([ids, batch.column("node").to_numpy()])
            keys = np.concatenate([keys, batch.column(group).to_numpy() if group else
                                   np.zeros(batch.num_rows, np.int64)])
            # The last group may go on in the next batch.
            done = yield from _blocks(keys, ids, vectors, False)
            keys, ids, vectors = keys[done:], ids[done:], vectors[done:]
        if len(ids):
            yield from _blocks(keys, ids, vectors, True)

    def _blocks(keys, ids, vectors, last) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.diff(keys, prepend=keys[:1] - 1))
        cuts = np.unique(np.concatenate([np.arange(start, end, size) for start, end in
                                         zip(starts, np.append(starts[1:], len(ids)))] + [starts]))
        ends = np.append(cuts[1:], len(ids))
        if not last:
            cuts, ends = cuts[:-1], ends[:-1]
        for start, end in zip(cuts.tolist(), ends.tolist()):
            if end - start > 1:
                yield _nearest_in_block(ids[start:end], vectors[start:end], k)
        return int(ends[-1]) if len(ends) else 0

    return rows.mapInArrow(compare, FOUND)


def _best_links(rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    """The ``k`` nearest different others of each node, from all rows of some nodes in
    order. One row of each has its vector."""
    nodes, lists = rows.column("node").to_numpy(), rows.column("links")
    owner = np.repeat(nodes, pc.list_value_length(lists).to_numpy())
    near, other = (lists.flatten().field(name).to_numpy() for name in ("distance", "other"))
    order = np.lexsort((other, near, owner))
    links = np.rec.fromarrays([owner[order], near[order], other[order]])
    links = links[np.append(True, links[1:] != links[:-1])[:len(links)]]
    own = np.unique(nodes)
    place = np.arange(len(links)) - np.searchsorted(links.f0, links.f0)
    links = links[place < k]
    offsets = np.searchsorted(links.f0, np.append(own, own[-1] + 1)).astype(np.int32)
    found = pa.StructArray.from_arrays([pa.array(links.f1.copy()), pa.array(links.f2.copy())],
                                       ["distance", "other"])
    return pa.RecordBatch.from_arrays(
        [pa.array(own), rows.column("vector").drop_null(),
         pa.ListArray.from_arrays(offsets, found)], ["node", "vector", "links"])


def _with_best_links(graph: DataFrame, found: DataFrame, k: int) -> DataFrame:
    """The graph's nodes, each with its ``k`` nearest others among its links and those
    found. A node goes to few places, so its rows are few."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pa.concat_batches([rest, batch])
            nodes = rows.column("node").to_numpy()
            # The last node may go on in the next batch.
            cut = int(np.searchsorted(nodes, nodes[-1])) if len(nodes) else 0
            if cut:
                yield _best_links(rows.slice(0, cut), k)
            rest = rows.slice(cut)
        if rest is not None and rest.num_rows:
            yield _best_links(rest, k)

    rows = graph.select("node", "vector", "links").unionByName(found, allowMissingColumns=True)
    return rows.repartition("node").sortWithinPartitions("node").mapInArrow(
        merge, f"node bigint, vector array<float>, links {LINKS}")


def _first_links(nodes: DataFrame, k: int) -> DataFrame:
    """Links among vectors that stand together in a few random orders: sorted by
    the signs of random projections and compared in blocks."""

    @F.pandas_udf("array<bigint>")
    def signs(vectors: pd.Series) -> pd.Series:
        if not len(vectors):
            return vectors
        stacked = np.stack(vectors)
        planes = np.random.default_rng(0).normal(size=(stacked.shape[1], 12 * FIRST_ORDERS))
        places = (stacked @ planes > 0).reshape(len(stacked), FIRST_ORDERS, 12)
        return pd.Series(list(places @ (1 << np.arange(12)) + (np.arange(FIRST_ORDERS) << 12)))

    order = ["place", "node"]
    rows = (nodes.select("node", "vector", F.explode(signs("vector")).alias("place"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("node", "vector", F.shiftright("place", 12).alias("order")))
    return _compared(rows, "order", FIRST_BLOCK, k)


def _neighbours_meet(graph: DataFrame, k: int) -> DataFrame:
    """Links found where nodes meet: each goes to those that it links to, and stays at its
    own place. A node that very many link to has them meet in groups of about MEETING."""
    visits = graph.select("node", "vector", F.explode(F.concat(
        F.array("node"), "links.other")).alias("place"))
    crowded = visits.groupBy("place").count().where(F.col("count") > MEETING).select(
        "place", F.ceil(F.col("count") / MEETING).alias("groups"))
    group = F.xxhash64("place", F.pmod(F.xxhash64("node"), F.coalesce("groups", F.lit(1))))
    dealt = (visits.join(F.broadcast(crowded), "place", "left")
             .select("node", "vector", group.alias("meeting")))
    return _compared(dealt.repartition("meeting").sortWithinPartitions("meeting"),
                     "meeting", 2 * MEETING, k)


def neighbour_graph(nodes: DataFrame, k: int = GRAPH_NEIGHBOURS) -> DataFrame:
    """Each node's ``links`` to its ``k`` nearest others as far as NN-descent finds them,
    from ``node`` and ``vector`` (float array). Rounds end when they no longer bring the
    neighbours nearer by LEAST_GAIN on average. Every round is checkpointed."""
    graph = nodes.select("node", "vector", F.array().cast(LINKS).alias("links"))
    found, length = _first_links(nodes, k), float("inf")
    while True:
        graph = _with_best_links(graph, found, k).checkpoint()
        before, length = length, graph.agg(F.avg(F.aggregate(
            "links.distance", F.lit(0.0), lambda total, x: total + x))).first()[0] or 0.0
        if length >= (1 - LEAST_GAIN) * before or not length:
            return graph
        found = _neighbours_meet(graph, k)


def distance(left: str, right: str) -> Column:
    """Euclidean distance in double precision."""
    squares = F.zip_with(left, right, lambda x, y: (x.cast("double") - y) * (x.cast("double") - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def walk(graph: DataFrame, starts: DataFrame, searched: int = SEARCHED) -> DataFrame:
    """The ``searched`` nearest nodes that greedy search finds for each query.

    ``starts`` has ``query_id``, the query's ``target`` vector and a ``node`` to start
    from. Each round visits what the nodes kept last link to; it ends when no query keeps
    another node. Rows of one query stay together, so that a round moves rows twice: to
    the graph's nodes and back.
    """
    places = graph.select("node", "vector", F.col("links.other").alias("others"))
    order = Window.partitionBy("query_id").orderBy("score", "node")
    visits, kept = starts, None
    while True:
        seen = visits.join(places, "node").select(
            "query_id", "target", "node", distance("target", "vector").alias("score"), "others",
            F.lit(True).alias("new"))
        if kept is not None:
            seen = seen.unionByName(kept.withColumn("new", F.lit(False)))
        kept = (seen.repartition("query_id").groupBy("query_id", "node").agg(
            F.first("target").alias("target"), F.first("score").alias("score"),
            F.first("others").alias("others"), F.min("new").alias("new"))
            .withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= searched).drop("place").checkpoint())
        if kept.where("new").isEmpty():
            return kept.select("query_id", "node", "score")
        visits = (kept.where("new").select("query_id", "target", F.explode("others").alias("node"))
                  .dropDuplicates(["query_id", "node"])
                  .join(kept.select("query_id", "node"), ["query_id", "node"], "left_anti"))


def nearest(embeddings: DataFrame, queries: Column, k: int = K) -> DataFrame:
    """For the rows chosen by ``queries`` their ``k`` nearest others found:
    ``query_id``, ``rank`` from 1, ``vec_id``, ``score`` (the distance).

    Null and zero vectors, and those with null or non-finite components, take no
    part. Vectors are compared with those of their own length, each length having
    its own graph. Equal vectors are one node of the graph, so copies don't crowd out neighbours.
    """
    shared_dir(embeddings.sparkSession)
    rows = embeddings.where(usable() & F.exists("embedding", lambda x: x != 0)
                            & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<float>").alias("vector"))
    sizes = sorted(row["size"] for row in rows.select(F.size("vector").alias("size"))
                   .distinct().collect())
    found = [_nearest_alike(rows.where(F.size("vector") == size), queries, k)
             for size in sizes or [0]]
    return reduce(DataFrame.unionByName, found)


def _nearest_alike(rows: DataFrame, queries: Column, k: int) -> DataFrame:
    """``nearest`` among usable vectors of one length: ``vec_id`` and ``vector``."""
    nodes = rows.groupBy("vector").agg(F.min("vec_id").alias("node")).checkpoint()
    members = rows.join(nodes, "vector").select("vec_id", "node", "vector").distinct()
    # No query needs more than k others among equal vectors, ties going to small ids.
    by_id = Window.partitionBy("node").orderBy("vec_id")
    copies = (members.select("vec_id", "node").withColumn("place", F.row_number().over(by_id))
              .where(F.col("place") <= k + 1).drop("place"))
    starts = members.where(queries).select(F.col("vec_id").alias("query_id"),
                                           F.col("vector").alias("target"), "node")
    found = walk(neighbour_graph(nodes), starts, max(SEARCHED, 2 * k))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.join(copies, "node").where("vec_id <> query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings found for every hundredth one, among all."""
    return nearest(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)
