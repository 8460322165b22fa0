"""The tree of turns that conversations share from their start, and what storing each
shared turn once saves.

Conversations are dealt into shards by the order of their turns, so that those with
a common start are neighbours. Each shard sorts a matrix of turn numbers, padded at the
end; where a row differs from the one before in any column so far, a node starts. Only
nodes at the edge of a shard can go on in the next. Each shard adds what it alone sees
of them: a node and its tokens count where it starts, a leaf where it ends.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.session import shared_dir, stored

SHARD_TURNS = 500_000
MATRIX_COLUMNS = 64

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
# shard_node names a node that several shards share, owner such a parent.
PIECE = ("shard_node binary, owner binary, conv_id bigint, depth bigint, parent_conv_id bigint, "
         "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, "
         "endings array<bigint>")
DIGEST = "conv_id bigint, depth bigint, ends_sha256 string"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as two hashes of role and text,
    which tell turns apart, and the ``size`` of its text in UTF-8 bytes.

    Turns are ordered by number, then role and text; null numbers come first, repeated
    rows are turns of their own, and a null role or text is empty. Rows without a
    conversation id belong to no conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    ordered = (turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id")
               .agg(F.sort_array(F.collect_list(said)).alias("said")))
    return ordered.select("conv_id", F.transform("said", lambda turn: F.struct(
        F.xxhash64(turn["role"], turn["text"]).alias("a"),
        F.xxhash64(F.lit(1), turn["text"], turn["role"]).alias("b"),
        F.octet_length(turn["text"]).cast("bigint").alias("size"))).alias("turns"))


def _common(first: str, second: str) -> Column:
    """How many turns two conversations share from their start."""
    unequal = F.array_position(F.zip_with(first, second, lambda a, b: a.eqNullSafe(b)), False)
    return F.when(unequal > 0, unequal - 1).otherwise(F.size(first).cast("bigint"))


def _edges(shards: DataFrame) -> dict[int, tuple[int, int, int, int]]:
    """Per shard the ids of its first and last conversation, and how many turns they
    share with their neighbours in the shards before and after (none there: -1)."""
    ends = (shards.groupBy("shard").agg(F.min(F.struct("turns", "conv_id")).alias("first"),
                                        F.max(F.struct("turns", "conv_id")).alias("last")))
    order = Window.orderBy("shard")
    near = ends.select(
        "shard", F.col("first.conv_id").alias("first_id"), F.col("last.conv_id").alias("last_id"),
        F.col("first.turns").alias("first"), F.lag("last.turns").over(order).alias("before"),
        F.col("last.turns").alias("last"), F.lead("first.turns").over(order).alias("after"))
    rows = near.select("shard", "first_id", "last_id",
                       F.when(F.col("before").isNull(), -1).otherwise(_common("first", "before")),
                       F.when(F.col("after").isNull(), -1).otherwise(_common("last", "after")))
    return {row[0]: tuple(row[1:]) for row in rows.collect()}


class ShardTree:
    """The nodes of one shard's conversations, numbered from the root, level by level."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, turns: np.ndarray, lengths: np.ndarray):
        """``turns`` are whole numbers, equal for equal turns, of one conversation after
        the other; ``sizes`` has how many each has, ``lengths`` their texts' lengths."""
        starts, rows = np.cumsum(sizes) - sizes, np.arange(len(ids))
        levels = [(np.array([-1]), np.array([len(ids)]), np.array([ids.min()]), np.array([0]))]
        self.ends, count, depth = np.zeros(len(ids), np.int64), 1, 0
        # Deep conversations go on in further matrices, so that few cells are padding.
        while len(rows := rows[sizes[rows] > depth]):
            columns = depth + np.arange(min(MATRIX_COLUMNS, sizes[rows].max() - depth))
            there = columns < sizes[rows, None]
            cells = np.minimum(starts[rows, None] + columns, len(turns) - 1)
            matrix = np.column_stack([self.ends[rows], np.where(there, turns[cells], -1)])
            order = np.lexsort(matrix.T[::-1])
            rows, matrix, there = rows[order], matrix[order], there[order]
            differs = np.ones(matrix.shape, bool)
            differs[1:] = np.logical_or.accumulate(matrix[1:] != matrix[:-1], axis=1)
            for column in range(len(columns)):
                begins = np.flatnonzero(differs[:, column + 1])
                members = np.diff(begins, append=len(rows))
                real = there[begins, column]
                numbers = np.where(real, count + np.cumsum(real) - 1, -1)
                levels.append((self.ends[rows[begins[real]]], members[real],
                               np.minimum.reduceat(ids[rows], begins)[real],
                               lengths[starts[rows[begins[real]]] + depth + column]))
                own = np.repeat(numbers, members)
                self.ends[rows[own >= 0]] = own[own >= 0]
                count += int(real.sum())
            depth += len(columns)
        self.parents, self.members, self.smallest, self.lengths = map(np.concatenate, zip(*levels))
        self.depths = np.repeat(np.arange(len(levels)), [len(level[0]) for level in levels])
        self.levels = np.cumsum([0, *(len(level[0]) for level in levels)])

    def path(self, row: int) -> list[int]:
        """The nodes of a conversation, from the root to its last turn."""
        path = [int(self.ends[row])]
        while path[-1]:
            path.append(int(self.parents[path[-1]]))
        return path[::-1]

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.int64)
        for start, end in zip(self.levels[-2:0:-1], self.levels[:1:-1]):
            np.add.at(sums, self.parents[start:end], sums[start:end])
        return sums


def _turn_numbers(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Small whole numbers, equal where both hashes are."""
    order = np.lexsort((b, a))
    differs = np.ones(len(a), bool)
    differs[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
    numbers = np.empty(len(a), np.int64)
    numbers[order] = np.cumsum(differs) - 1
    return numbers


def _shard_nodes(shard: pa.Table, edges: tuple[int, int, int, int]) -> pa.RecordBatch:
    """The nodes as far as this shard sees them."""
    first, last, before, after = edges
    ids = shard["conv_id"].to_numpy()
    lists = shard["turns"].combine_chunks()
    sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    a, b, lengths = (lists.flatten().field(name).to_numpy() for name in ("a", "b", "size"))
    tree = ShardTree(ids, sizes, _turn_numbers(a, b), lengths)
    count, starts = len(tree.parents), np.cumsum(sizes) - sizes

    # Nodes shared with other shards are named by a hash of the turns that lead to them.
    names, starts_here, ends_here = np.full(count, None), np.ones(count, bool), np.ones(count, bool)
    for conv_id, shared, own in ((first, before, starts_here), (last, after, ends_here)):
        row, name = int(np.flatnonzero(ids == conv_id)[0]), hashlib.blake2b(digest_size=16)
        for depth, node in enumerate(tree.path(row)[:shared + 1]):
            if depth:
                turn = starts[row] + depth - 1
                name.update(a[turn].tobytes() + b[turn].tobytes())
            names[node], own[node] = name.digest(), False

    root, parents = tree.parents < 0, np.maximum(tree.parents, 0)
    owners = np.where(root, None, names[parents])
    children = np.bincount(parents[1:], minlength=count)
    by_end = np.argsort(tree.ends, kind="stable")
    offsets = np.searchsorted(tree.ends[by_end], np.arange(count + 1)).astype(np.int32)
    columns = {
        "shard_node": pa.array(names, pa.binary()), "owner": pa.array(owners, pa.binary()),
        "conv_id": tree.smallest, "depth": tree.depths,
        "parent_conv_id": pa.array(tree.smallest[parents], mask=root | (owners != None)),
        "n_convs": tree.members,
        "n_children": np.bincount(parents[1:], starts_here[1:], count).astype(np.int64),
        "n_leaves": tree.subtree_sums((children == 0) & ends_here),
        "saved_tokens": tree.subtree_sums((tree.members - starts_here) * tree.lengths),
        "endings": pa.ListArray.from_arrays(offsets, pa.array(ids[by_end]))}
    return pa.RecordBatch.from_pydict(columns)


class TurnTree:
    """The tree over ``conv_id`` and ``turns`` as ``conversations`` gives them, one row
    for each conversation; a conversation may have no turns."""

    def __init__(self, talks: DataFrame, shard_turns: int = SHARD_TURNS):
        spark = talks.sparkSession
        shared_dir(spark)
        talks = stored(talks.select("conv_id", "turns"), "conversations")
        cells = talks.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
        # The ids also split a conversation with very many copies.
        shards = (talks.repartitionByRange(max(1, -(-cells // shard_turns)), "turns", "conv_id")
                  .withColumn("shard", F.spark_partition_id()).checkpoint())
        edges = spark.sparkContext.broadcast(_edges(shards))

        def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if batches := list(batches):
                shard = pa.Table.from_batches(batches)
                yield _shard_nodes(shard, edges.value[shard["shard"][0].as_py()])

        self._pieces = stored(shards.mapInArrow(grow, PIECE), "turn-tree")
        self._shared = stored(
            self._pieces.where("shard_node IS NOT NULL").groupBy("shard_node", "owner", "depth")
            .agg(F.min("conv_id").alias("conv_id"),
                 *(F.sum(name).alias(name) for name in SUMS)), "shared-nodes")

    def nodes(self) -> DataFrame:
        """One row per node: ``conv_id``, the smallest of its conversations, and its
        ``depth`` name it. ``parent_conv_id`` does so for the node above (root: null).
        ``n_convs`` conversations start with its turns; it has ``n_children``;
        ``n_leaves`` nodes below it, or itself, have none. ``saved_tokens`` is what its
        subtree saves, in bytes: for every node the text of its last turn, as often as
        further conversations share it. No conversations make no nodes."""
        nodes = (self._pieces.where("shard_node IS NULL").drop("shard_node", "endings")
                 .unionByName(self._shared.drop("shard_node"), allowMissingColumns=True))
        parents = self._shared.select(F.col("shard_node").alias("owner"),
                                      F.col("conv_id").alias("parent_conv_id"))
        below_shared = nodes.where("owner IS NOT NULL").drop("parent_conv_id").join(parents, "owner")
        return (nodes.where("owner IS NULL").unionByName(below_shared)
                .select("conv_id", "depth", "parent_conv_id", *SUMS))

    def endings(self) -> DataFrame:
        """For every conversation (``ending``) the ``conv_id`` and ``depth`` of the node
        that its last turn is."""
        names = self._shared.select("shard_node", "conv_id")
        ends = self._pieces.select("shard_node", "conv_id", "depth", F.explode("endings").alias("ending"))
        shared = ends.where("shard_node IS NOT NULL").drop("conv_id").join(names, "shard_node")
        return ends.where("shard_node IS NULL").unionByName(shared).drop("shard_node")


def ending_digests(endings: DataFrame) -> DataFrame:
    """Per node the SHA-256 digest of its endings' ids, ascending, with commas between.
    Ids are read in order, so that a node may have more than fit into memory."""
    key = ["conv_id", "depth"]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_node, hashed = None, None
        for batch in batches:
            nodes = np.stack([batch.column(name).to_numpy() for name in key])
            ids = batch.column("ending").to_pylist()
            begins = np.flatnonzero(np.diff(nodes, prepend=nodes[:, :1] - 1).any(axis=0)).tolist()
            done = []
            for start, end in zip(begins, [*begins[1:], len(ids)]):
                node, text = tuple(nodes[:, start].tolist()), ",".join(map(str, ids[start:end]))
                if node == open_node:
                    hashed.update(f",{text}".encode())
                    continue
                if hashed:
                    done.append((*open_node, hashed.hexdigest()))
                open_node, hashed = node, hashlib.sha256(text.encode())
            yield _digest_rows(done)
        if hashed:
            yield _digest_rows([(*open_node, hashed.hexdigest())])

    return (endings.repartition(*key).sortWithinPartitions(*key, "ending")
            .mapInArrow(digest, DIGEST))


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[], [], []]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, (pa.int64(), pa.int64(), pa.string()))],
        ["conv_id", "depth", "ends_sha256"])


def tree_digests(talks: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the tree, each with a digest of the conversations that end there."""
    tree = TurnTree(talks, shard_turns)
    return (tree.nodes().join(ending_digests(tree.endings()), ["conv_id", "depth"], "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))))
