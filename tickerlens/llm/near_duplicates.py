"""Near-duplicate documents by SimHash fingerprints of their word shingles.

Two 64-bit fingerprints that differ in at most 3 bits share at least 5 of their
8 bytes at the same places. Posting lists of byte triples bring such pairs
together, the shared bytes are counted, and the rest is checked bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
BYTES = 8
LONGEST_LIST = 2_000

# Of any 5 places among 8, at least 3 lie in the same half.
PLACES = [places for half in (range(4), range(4, 8)) for places in combinations(half, 3)]


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: bit by bit, what more than half of its
    shingles' hashes hold. A-Z are lower-cased and words split at ASCII white
    space; shorter texts are one shingle, texts without words give 0."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words)))) \
        if len(tokens) > words else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles), "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, BYTES), axis=1, bitorder="little")
    ones = bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of each whole text and its ``fingerprint``, as signed longs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(text.as_py(), words) for text in batch.column("text")),
                                np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(found.view(np.int64))],
                ["doc_id", "text_hash", "fingerprint"])

    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.xxhash64("text").alias("text_hash"),
                            F.col("text").cast("binary").alias("text")).mapInArrow(
        rows, "doc_id bigint, text_hash bigint, fingerprint bigint")


def linked(prints: np.ndarray, max_bits: int = MAX_BITS) -> list[tuple[int, int]]:
    """Links, as positions, that join all fingerprints of one posting list that
    are near each other, directly or through others: one less than each group has."""
    left, links = np.arange(len(prints)), []
    while len(left) > 1:
        first, left = int(left[0]), left[1:]
        waiting = [first]
        while waiting and len(left):
            differing = prints[left] ^ prints[waiting.pop()]
            shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
            # Few pairs share enough bytes to be near; only their bits are compared.
            tallied = np.flatnonzero(shared >= BYTES - max_bits)
            near = tallied[np.bitwise_count(differing[tallied]) <= max_bits]
            found = left[near].tolist()
            links += [(first, other) for other in found]
            waiting += found
            left = np.delete(left, near)
    return links


def _links(prints: DataFrame, longest_list: int) -> DataFrame:
    """Links between the ids of distinct fingerprints. A posting list longer than
    ``longest_list`` is dealt into blocks, and each pair of blocks is one task's work."""
    byte_mask = lambda places: sum(0xFF << 8 * place for place in places)
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    entries = prints.select("id", "fingerprint", F.posexplode(F.array(*(
        F.col("fingerprint").bitwiseAND(F.lit(signed(byte_mask(places))).cast("bigint"))
        for places in PLACES))).alias("places", "shared"))
    long_lists = (entries.groupBy("places", "shared").count().where(F.col("count") > longest_list)
                  .select("places", "shared", F.ceil(F.col("count") / longest_list).alias("blocks")))
    block = F.pmod(F.xxhash64("id"), "blocks")
    dealt = (entries.join(long_lists, ["places", "shared"], "left")
             .fillna(1, ["blocks"]).withColumn("block", block)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
             .groupBy("places", "shared", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high"))
             .agg(F.collect_list(F.struct("id", "fingerprint")).alias("members"))
             .where(F.size("members") > 1)
             .select("members.id", "members.fingerprint"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs: list[tuple[int, int]] = []
            for ids, members in zip(batch.column("id"), batch.column("fingerprint")):
                ids = ids.values.to_numpy()
                found = linked(members.values.to_numpy().view(np.uint64))
                pairs += [(int(ids[a]), int(ids[b])) for a, b in found]
            ends = np.array(pairs, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])],
                                             ["a", "b"])

    return dealt.mapInArrow(compare, "a bigint, b bigint").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that it is linked to, directly or
    through others, for every id in ``links`` (columns a and b).

    Each round an id takes the smallest label among its neighbours and then its
    label's label. Labels only fall, so the rounds end. Each is checkpointed.
    """
    both = links.unionByName(links.select(F.col("a").alias("b"), F.col("b").alias("a"))).checkpoint()
    labels = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("component")).select(
        "id", F.least("id", "component").alias("component")).checkpoint()
    while True:
        nearby = (both.join(labels.withColumnRenamed("id", "b"), "b")
                  .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("nearby")))
        lower = labels.join(nearby, "id").select(
            "id", F.col("component").alias("old"), F.least("component", "nearby").alias("next"))
        ahead = labels.select(F.col("id").alias("next"), F.col("component").alias("ahead"))
        settled = lower.join(ahead, "next").select(
            "id", "old", F.least("next", "ahead").alias("component")).checkpoint()
        labels = settled.select("id", "component")
        if settled.where("component < old").isEmpty():
            return labels


def grouped(prints: DataFrame, longest_list: int = LONGEST_LIST) -> DataFrame:
    """For every distinct fingerprint of ``prints`` its ``group``, named by one of the
    fingerprints linked to it, and as ``first`` the row with the smallest id.

    Equal fingerprints are one node, so a text's copies cost one row here.
    """
    distinct = prints.groupBy(F.col("fingerprint").alias("id"), "fingerprint").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("without_id"), "doc_id", "text_hash")).alias("first")).checkpoint()
    found = components(_links(distinct, longest_list))
    return distinct.join(found, "id", "left").select(
        "fingerprint", F.coalesce("component", "id").alias("group"), "first")


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                    longest_list: int = LONGEST_LIST) -> DataFrame:
    """For every row its ``fingerprint`` as 16 hexadecimal digits and its
    ``component_id``: the smallest doc_id reachable over fingerprints that differ
    in at most 3 bits, its own included.

    A null text is empty; texts without words share the fingerprint 0. Repeated rows and
    rows without an id take part, but a group that has none but such rows has a null id.
    """
    shared_dir(documents.sparkSession)
    prints = fingerprints(documents, words).checkpoint()
    groups = grouped(prints, longest_list)
    named = groups.groupBy("group").agg(F.min("first").alias("named"))
    ids = groups.join(named, "group").select(
        "fingerprint", F.col("named.doc_id").alias("component_id"))
    return prints.join(ids, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id")


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Group the near-duplicates among all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents, all columns kept, with one row of each near-duplicate group: that
    with the smallest id. Rows of one id but different texts are different documents."""
    shared_dir(documents.sparkSession)
    groups = grouped(fingerprints(documents).checkpoint())
    kept = groups.groupBy("group").agg(F.min("first").alias("kept")).select(
        F.col("kept.doc_id").alias("kept_id"), F.col("kept.text_hash").alias("kept_hash"))
    rows = documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id"),
                            F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash"))
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("row.*")
