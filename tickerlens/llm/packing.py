"""Best-fit packing of tokenized documents into sequences of a fixed length.

Leaves of documents are packed on their own. Bins that are nearly full are
done; the emptier ones go up a tree, where each counts as one item and is
packed again with those of other leaves.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.tokens import encoded, tokenizer_json
from tickerlens.session import shared_dir

CAPACITY = 2048
LEAF_PIECES = 50_000
FAN_IN = 16
NEARLY_FULL = 0.995
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]


def token_pieces(documents: DataFrame, capacity: int = CAPACITY,
                 tokenizer: str | None = None) -> DataFrame:
    """Each text's ids and the end id, whole if they fit into ``capacity``, else
    cut into pieces of that length, of which the first may be shorter. A null
    text counts as empty. Repeated documents each give their own pieces."""
    definition = tokenizer_json(tokenizer)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = encoded(definition, batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts):
                size = len(ids) // 4
                ends = range(size % capacity or capacity, size + 1, capacity)
                starts = [0, *ends]
                rows += [(doc_id, piece, start, end - start, zlib.crc32(ids[4 * start:4 * end]))
                         for piece, (start, end) in enumerate(zip(starts, ends))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(zip(*rows), PIECE_TYPES)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        pieces, PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each item's bin and its place there, largest items first, each into the
    fullest bin that still takes it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while a bin with s tokens of space is open
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen, opened = capacity, opened, opened + 1
        bins[item], offsets[item] = chosen, capacity - space
        left = space - length
        if left:
            with_space[left].append(chosen)
            spaces |= 1 << left
    return bins, offsets


def _pack_groups(items: DataFrame, group: str, capacity: int, columns: str) -> DataFrame:
    """Best-fit within each value of ``group``; adds ``sequence_id`` and ``offset``."""

    def pack(frame: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_fit(frame["length"].to_numpy(), capacity)
        return frame.assign(sequence_id=frame[group] * (1 << 32) + bins,
                            offset=offsets)

    return items.groupBy(group).applyInPandas(
        pack, f"{columns}, {group} bigint, sequence_id bigint, offset bigint")


def _open_bins(packed: DataFrame, capacity: int, carried: int) -> DataFrame:
    """The bins of each group worth packing again with those of other groups.

    Best-fit leaves at most one bin of a group half full or emptier, and no two
    fuller ones go together. So the other groups can bring no more than one
    partner each, and the emptiest ``carried`` bins are all that can be needed.
    """
    bins = (packed.groupBy("node", "sequence_id").agg(F.sum("length").alias("length"))
            .where(F.col("length") < int(capacity * NEARLY_FULL)))
    order = Window.partitionBy("node").orderBy("length", "sequence_id")
    return (bins.withColumn("place", F.row_number().over(order))
            .where(F.col("place") <= carried).drop("place"))


def pack(pieces: DataFrame, capacity: int = CAPACITY,
         leaf_pieces: int = LEAF_PIECES) -> DataFrame:
    """Give every piece a sequence and its place there; sequences have no gaps
    and at most ``capacity`` tokens. Needs ``length`` from 1 to ``capacity``;
    the other columns of ``PIECE_SCHEMA`` are kept. Empty input, empty result.
    """
    shared_dir(pieces.sparkSession)
    leaves = max(1, -(-pieces.count() // leaf_pieces))
    packed = _pack_groups(
        pieces.withColumn("node", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"),
                                         F.lit(leaves)).cast("bigint")),
        "node", capacity, PIECE_SCHEMA).checkpoint()
    moves, nodes, level = None, leaves, 0
    bins = _open_bins(packed, capacity, leaves) if leaves > 1 else None
    while nodes > 1:
        nodes, level = -(-nodes // FAN_IN), level + 1
        # Sequence numbers of each level are kept apart by their highest digits.
        merged = _pack_groups(
            bins.select(F.col("sequence_id").alias("old"), "length",
                        (F.floor(F.col("node") % F.lit(1 << 24) / FAN_IN)
                         + F.lit(level << 24)).cast("bigint").alias("node")),
            "node", capacity, "old bigint, length bigint").checkpoint()
        step = merged.select("old", F.col("sequence_id").alias("new"),
                             F.col("offset").alias("shift"))
        if moves is None:
            moves = step
        else:
            later = step.select(F.col("old").alias("new"), F.col("new").alias("newer"),
                                F.col("shift").alias("more"))
            moves = moves.join(later, "new", "left").select(
                "old", F.coalesce("newer", "new").alias("new"),
                (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"))
        bins = _open_bins(merged, capacity, leaves)
    kept = ["doc_id", "piece", "start", "length", "ids_crc32"]
    if moves is None:
        return packed.select(*kept, "sequence_id", "offset")
    return packed.join(moves.withColumnRenamed("old", "sequence_id"), "sequence_id", "left").select(
        *kept, F.coalesce("new", "sequence_id").alias("sequence_id"),
        (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"))


def packed_documents(documents: DataFrame) -> DataFrame:
    """Tokenize documents once and pack their pieces."""
    shared_dir(documents.sparkSession)
    return pack(token_pieces(documents).checkpoint())


def packing_job(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 tokens as best-fit finds."""
    return packed_documents(spark.read.parquet(f"{root}/documents.parquet"))
