"""Token ids of a corpus in compressed, searchable shard files.

A shard holds the ids of consecutive documents as a wavelet matrix: it gives
the token at a position, counts a token and finds its occurrences without being
unpacked. Shards are rows of a Parquet table, so Spark's writer commits them
and any store that Spark reads can hold them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.llm.tokens import encoded, tokenizer_json
from tickerlens.llm.wavelet import WaveletMatrix
from tickerlens.session import new_work_dir

SHARD_TOKENS = 1 << 21
SHARD_SCHEMA = ("part int, shard int, doc_ids array<bigint>, doc_tokens array<bigint>, "
                "n_tokens bigint, zeros binary, planes binary")
DOCUMENT_SCHEMA = "part int, shard int, doc_id bigint, before bigint, n_tokens bigint, ids_crc32 bigint"


def _shard(part: int, number: int, doc_ids: list, ids: list[bytes]) -> dict:
    length, zeros, planes = WaveletMatrix.build(np.frombuffer(b"".join(ids), "<u4")).to_bytes()
    return {"part": part, "shard": number, "doc_ids": doc_ids,
            "doc_tokens": [len(one) // 4 for one in ids], "n_tokens": length,
            "zeros": zeros, "planes": planes}


def write_shards(documents: DataFrame, path: str, tokenizer: str | None = None,
                 shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all texts, each followed by the end id, in ascending
    order of ``doc_id`` (nulls first, repeated ids ordered by their text's hash).

    A null text counts as empty. A shard closes with the document that brings it
    to ``shard_tokens``; documents are never cut. An empty table gives no shards.
    """
    definition = tokenizer_json(tokenizer)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), ("shard", pa.int32()),
                            ("doc_ids", pa.list_(pa.int64())),
                            ("doc_tokens", pa.list_(pa.int64())), ("n_tokens", pa.int64()),
                            ("zeros", pa.binary()), ("planes", pa.binary())])
        part, number, doc_ids, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        for batch in batches:
            texts = encoded(definition, batch.column("text").to_pylist())
            for doc_id, one in zip(batch.column("doc_id").to_pylist(), texts):
                doc_ids.append(doc_id)
                ids.append(one)
                size += len(one) // 4
                if size >= shard_tokens:
                    yield pa.RecordBatch.from_pylist([_shard(part, number, doc_ids, ids)], schema)
                    number, doc_ids, ids, size = number + 1, [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_shard(part, number, doc_ids, ids)], schema)

    (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange("doc_id", F.xxhash64("text"))
     .sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(shards, SHARD_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def shard_starts(shards: DataFrame) -> DataFrame:
    """The number of tokens before each shard. Only one row for each written
    part passes through a single task."""
    sizes = shards.select("part", "shard", "n_tokens")
    before = lambda window: F.coalesce(
        F.sum("n_tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = (sizes.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
             .select("part", before(Window.orderBy("part")).alias("part_start")))
    return (sizes.withColumn("start", before(Window.partitionBy("part").orderBy("shard")))
            .join(parts, "part")
            .select("part", "shard", (F.col("part_start") + F.col("start")).alias("shard_start")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document read back from the shard files: where its ids start in the
    corpus, how many there are, and their checksum."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["n_tokens"], row["zeros"], row["planes"])
                ids = ids.decode().astype("<u4")
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = sizes.cumsum()
                sums = [zlib.crc32(ids[end - size:end]) for size, end in zip(sizes, ends)]
                same = lambda value: pa.array(np.full(len(sizes), value, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same(row["part"]), same(row["shard"]), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    ["part", "shard", "doc_id", "before", "n_tokens", "ids_crc32"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return (shards.mapInArrow(documents, DOCUMENT_SCHEMA)
            .join(shard_starts(shards), ["part", "shard"])
            .select("doc_id", (F.col("shard_start") + F.col("before")).alias("start"),
                    "n_tokens", "ids_crc32"))


def count_tokens(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` occurs in the stored corpus, by rank alone: no
    shard is unpacked. A token that never occurs has 0, an empty store no rows."""
    wanted = sorted(set(tokens))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix.from_bytes(row["n_tokens"], row["zeros"], row["planes"])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(wanted, pa.int64()),
                     pa.array([matrix.count(token) for token in wanted], pa.int64())],
                    ["token", "occurrences"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path).select("n_tokens", "zeros", "planes")
    return (shards.mapInArrow(counts, "token bigint, occurrences bigint")
            .groupBy("token").agg(F.sum("occurrences").alias("occurrences")))


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Every occurrence of a token: its ``position`` in the corpus, the document and
    the ``offset`` there, found by select in the compressed shards."""

    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                matrix = WaveletMatrix.from_bytes(row["n_tokens"], row["zeros"], row["planes"])
                number = matrix.count(token)
                places = np.fromiter((matrix.find(token, n) for n in range(number)), np.int64, number)
                sizes = np.array(row["doc_tokens"], np.int64)
                ends = sizes.cumsum()
                documents = np.searchsorted(ends, places, side="right")
                same = lambda value: pa.array(np.full(number, value, np.int32))
                yield pa.RecordBatch.from_arrays(
                    [same(row["part"]), same(row["shard"]), pa.array(places),
                     pa.array(row["doc_ids"], pa.int64()).take(pa.array(documents)),
                     pa.array(places - (ends - sizes)[documents])],
                    ["part", "shard", "place", "doc_id", "offset"])

    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    return (shards.mapInArrow(occurrences, "part int, shard int, place bigint, doc_id bigint, "
                                           "offset bigint")
            .join(shard_starts(shards), ["part", "shard"])
            .select((F.col("shard_start") + F.col("place")).alias("position"), "doc_id", "offset"))


def tokens_at(spark: SparkSession, path: str, positions: DataFrame) -> DataFrame:
    """The token at each distinct ``position`` of the corpus; positions outside it
    give no row. Shards without a wanted position are not sent anywhere."""
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    stretch = lambda position: F.floor(position / F.lit(SHARD_TOKENS))
    start, end = F.col("shard_start"), F.col("shard_start") + F.col("n_tokens")
    # Shards and positions meet by equal stretches of the corpus, then exactly.
    covered = (shard_starts(shards).join(shards.select("part", "shard", "n_tokens"), ["part", "shard"])
               .withColumn("stretch", F.explode(F.sequence(stretch(start), stretch(end - 1)))))
    wanted = (positions.select(F.col("position").cast("bigint").alias("position")).distinct()
              .withColumn("stretch", stretch(F.col("position"))).join(covered, "stretch")
              .where((F.col("position") >= start) & (F.col("position") < end))
              .select("part", "shard", "position", (F.col("position") - start).alias("place")))

    def read(shard: pd.DataFrame, places: pd.DataFrame) -> pd.DataFrame:
        tokens = []
        if len(places):
            row = shard.iloc[0]
            matrix = WaveletMatrix.from_bytes(int(row["n_tokens"]), row["zeros"], row["planes"])
            tokens = [matrix.access(place) for place in places["place"]]
        return pd.DataFrame({"position": places["position"], "token": tokens}, dtype="int64")

    used = (spark.read.schema(SHARD_SCHEMA).parquet(path)
            .select("part", "shard", "n_tokens", "zeros", "planes")
            .join(wanted.select("part", "shard").distinct(), ["part", "shard"], "left_semi"))
    return (used.groupBy("part", "shard").cogroup(wanted.groupBy("part", "shard"))
            .applyInPandas(read, "position bigint, token bigint"))


def token_store_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the token ids of all documents and read every document back."""
    path = new_work_dir(spark, "token-shards")
    write_shards(spark.read.parquet(f"{root}/documents.parquet"), path)
    return read_documents(spark, path)
