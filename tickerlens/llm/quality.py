"""A quality classifier for documents: a factorisation machine over hashed words,
structure statistics and the stated text length.

Besides a weight, each feature has a short vector; the product of two features'
vectors is the weight of their pair. All pairs of a text are summed in linear
time, as half of the squared sum less the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.features import SIZE, Rows, batches, slices, text_features

RANK = 6
TRAINING_ROWS = 12_000
EPOCHS = 5
ACCEPTED = 0.7
LENGTH_LEVELS = 32


@dataclass
class FactorisationMachine:
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def margins(self, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each text, and its summed vectors."""
        scaled = self.vectors[rows.numbers] * rows.values[:, None]
        total = rows.sums(scaled)
        pairs = (total ** 2 - rows.sums(scaled ** 2)).sum(axis=1) / 2
        return self.bias + rows.sums(self.weights[rows.numbers] * rows.values) + pairs, total

    def scores(self, rows: Rows) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows)[0].astype(float), -30, 30)))


def fit(rows: Rows, good: np.ndarray, size: int, epochs: int = EPOCHS, rate: float = 0.1,
        decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Fit by logistic loss with steps that shrink for often-seen features. Without
    both kinds of label the scores stay at the share of good rows."""
    share = (good.sum() + 1) / (len(good) + 2)
    machine = FactorisationMachine(
        float(np.log(share / (1 - share))), np.zeros(size, np.float32),
        np.random.default_rng(seed).normal(0, 0.01, (size, RANK)).astype(np.float32))
    if len(np.unique(good)) < 2:
        machine.vectors[:] = 0
        return machine
    seen, seen_vectors = np.full(size, 1e-6), np.full((size, RANK), 1e-6)
    for epoch in range(epochs):
        for chosen, part in batches(rows, 128, seed + epoch):
            margin, total = machine.margins(part)
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - good[chosen]) / len(chosen)
            machine.bias -= rate * float(error.sum())
            sizes = part.sizes()
            slope = np.repeat(error, sizes) * part.values
            used, place = np.unique(part.numbers, return_inverse=True)
            sums = lambda values: np.bincount(place, values, len(used))
            step = sums(slope) + decay * machine.weights[used]
            seen[used] += step ** 2
            machine.weights[used] -= rate * step / np.sqrt(seen[used])
            others = np.repeat(total, sizes, axis=0) - machine.vectors[part.numbers] \
                * part.values[:, None]
            for k in range(RANK):
                step = sums(slope * others[:, k]) + decay * machine.vectors[used, k]
                seen_vectors[used, k] += step ** 2
                machine.vectors[used, k] -= 0.2 * rate * step / np.sqrt(seen_vectors[used, k])
    return machine


def document_features(texts: pd.Series, lengths: pd.Series) -> Rows:
    """A text's own features and the level of its stated length (none: level 0)."""
    rows = text_features(texts)
    if not len(rows.starts):
        return rows
    levels = np.log2(lengths.astype(float).fillna(0).clip(lower=0) + 1).astype(int)
    ends = np.cumsum(rows.sizes())
    return Rows(np.insert(rows.numbers, ends, SIZE + np.minimum(levels, LENGTH_LEVELS - 1)),
                np.insert(rows.values, ends, 1), rows.starts + np.arange(len(ends)), rows.words)


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, never learned from: their accuracy is honest."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def train(documents: DataFrame, labels: DataFrame,
          training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Learn from at most ``training_rows`` labelled rows, chosen by a hash of their
    ids; held-out rows, null labels and null ids are left aside."""
    chosen = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
              .select("doc_id", F.col("quality").cast("int").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(training_rows))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = document_features(frame["text"], frame["n_chars"])
            cut = rows.starts[1:]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "quality": frame["quality"],
                                "numbers": np.split(rows.numbers.astype("int32"), cut),
                                "values": np.split(rows.values, cut)})

    found = (documents.select("doc_id", "text", "n_chars").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(features, "doc_id bigint, quality int, numbers array<int>, "
                                    "values array<float>")
             # An id may stand in many rows, so the joined rows are bounded as well.
             .orderBy(F.xxhash64("doc_id"), "doc_id", F.xxhash64("numbers")).limit(training_rows)
             .toArrow().sort_by("doc_id"))
    sizes = np.diff(found["numbers"].combine_chunks().offsets.to_numpy()) if len(found) else []
    starts = np.concatenate([[0], np.cumsum(sizes)])[:-1].astype(np.int64)
    flat = lambda name: found[name].combine_chunks().flatten().to_numpy()
    rows = Rows(flat("numbers").astype(np.int64), flat("values"), starts, np.zeros(len(starts), int))
    return fit(rows, found["quality"].to_numpy(), SIZE + LENGTH_LEVELS)


def quality_score(machine: FactorisationMachine, text: str = "text",
                  n_chars: str = "n_chars") -> Column:
    """The probability that a document is good, from its whole text."""
    shared = SparkSession.active().sparkContext.broadcast(machine)

    @F.pandas_udf("double")
    def score(columns: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in columns:
            yield pd.Series([score for part in zip(slices(texts), slices(lengths))
                             for score in shared.value.scores(document_features(*part))],
                            dtype="float64")

    return score(F.col(text), F.col(n_chars))


def scored_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) of every row.
    Null and empty texts are scored too, repeated rows each on their own."""
    machine = train(documents, labels)
    return documents.select("doc_id", held_out().alias("held_out"),
                            quality_score(machine).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int"))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Score the quality of all documents as the labelled ones show it."""
    return scored_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            spark.read.parquet(f"{root}/labels.parquet"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return documents.where(quality_score(train(documents, labels)) >= ACCEPTED)
