"""Scoring documents with a language model learned from the corpus itself.

Word counts cover all training texts. The most frequent words form the vocabulary
of a gated recurrent model, which grows with the corpus; a word outside it has the probability of that group
times its share of the group's counts, so the model knows every word.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.gated_model import GatedModel, Lanes
from tickerlens.session import new_work_dir

# The end of a text, counted as a word. No real word is empty.
END = b""
LEAST_VOCABULARY = 1_600
VOCABULARY_GROWTH = 8
COMMON_WORDS = 250_000
TRAINING_LANES = 64
LEARNED_TOGETHER = 1_000_000
AVERAGED_TOGETHER = 256
SLICE = 1 << 16
SCORED = ("doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, log_counts double, "
          "model double, outside bigint, words array<binary>, times array<int>")


def is_held_out(doc_id: int | None) -> bool:
    """One document in seven is scored but not learned from."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


def word_lists(texts: pa.Array, rows: int = 1000) -> Iterator[pa.ListArray]:
    """Each text's words, A-Z lower-cased and split at ASCII white space, and the end;
    some ``rows`` at a time."""
    for start in range(0, len(texts), rows):
        # Only ASCII bytes matter here, so the text need not be valid UTF-8.
        part = pc.fill_null(texts.slice(start, rows), b"").view(pa.string())
        part = pc.ascii_trim_whitespace(pc.ascii_lower(part))
        # Splitting leaves an empty word after the last space, which is the end.
        closed = pc.binary_join_element_wise(part, "", " ")
        yield pc.ascii_split_whitespace(pc.if_else(pc.equal(part, ""), part, closed))


def _training_texts(batch: pa.RecordBatch) -> pa.Array:
    learned = [not is_held_out(doc_id) for doc_id in batch.column("doc_id").to_pylist()]
    return batch.column("text").filter(pa.array(learned, pa.bool_()))


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n``, its count in the training texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.chunked_array([own.flatten() for own in word_lists(_training_texts(batch))],
                                     pa.string()).value_counts()
            yield pa.RecordBatch.from_arrays([found.field("values").view(pa.binary()),
                                              found.field("counts")], ["word", "n"])

    return documents.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(
        F.sum("n").alias("n"))


def _ends(lists: pa.ListArray) -> np.ndarray:
    """Where each list ends among all values."""
    return np.cumsum(lists.value_lengths().to_numpy())


@dataclass
class CommonWords:
    """The words that tasks hold in memory, the end first and then the most frequent,
    with their counts, and totals over all words: tokens and distinct words."""

    places: dict[bytes, int]
    counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def vocabulary(self) -> int:
        """New words keep coming about as the root of a corpus's length, and so does
        the number of those met often enough to learn from."""
        return min(len(self.counts),
                   max(LEAST_VOCABULARY, int(VOCABULARY_GROWTH * np.sqrt(self.tokens))))

    def outside(self) -> float:
        """The smoothed count of all words outside the vocabulary and one unknown word."""
        rest = self.tokens - self.counts[:self.vocabulary].sum()
        return float(rest + self.distinct - self.vocabulary + 1)

    def first_model(self) -> GatedModel:
        return GatedModel.start(self.counts[:self.vocabulary].astype(float), self.outside())

    @cached_property
    def _words(self) -> pa.Array:
        return pa.array(list(self.places), pa.binary()).view(pa.string())

    def ids(self, words: pa.Array) -> np.ndarray:
        """Each word's place; for words not held, the number of those that are."""
        return pc.index_in(words, self._words).fill_null(len(self.counts)).to_numpy()


def common_words(counts: DataFrame, most: int = COMMON_WORDS) -> CommonWords:
    """The end, and all words that occur at least so often that no more than ``most``
    do; the bound is the lowest power of two that keeps to it."""
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).agg(
        F.count("*").alias("words"), F.sum("n").alias("tokens")).orderBy(F.desc("power")).collect()
    held = [row["power"] for row, total in zip(sizes, np.cumsum([row["words"] for row in sizes]))
            if total <= most]
    least = 1 << min(held) if held else 1 << 62
    is_end = F.col("word") == F.lit(END)
    found = counts.where((F.col("n") >= least) | is_end).withColumn("is_end", is_end).toArrow(
        ).to_pandas().sort_values(["is_end", "n", "word"], ascending=[False, False, True])
    return CommonWords({word: i for i, word in enumerate(found["word"])}, found["n"].to_numpy(),
                       sum(row["tokens"] for row in sizes), sum(row["words"] for row in sizes))


def train(documents: DataFrame, common: CommonWords) -> GatedModel:
    """Each task learns from all its training texts, from the same start; the results
    are averaged by their number of words, in teams of bounded size before all. Small partitions are
    learned from together, as a model that saw little text has little to add."""
    size, start = common.vocabulary, common.first_model()
    if not size:
        return start
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        model, seen, n_words = held.first_model(), {}, 0
        for batch in batches:
            texts = []
            for own in word_lists(_training_texts(batch)):
                texts += np.split(np.minimum(held.ids(own.flatten()), size), _ends(own)[:-1])
            if texts:
                model.train(Lanes.of(texts, held.places[END], TRAINING_LANES), seen)
                n_words += sum(map(len, texts))
        if n_words:
            weights, team = model.flat(), TaskContext.get().partitionId() // AVERAGED_TOGETHER
            for number, at in enumerate(range(0, len(weights), SLICE)):
                yield pa.RecordBatch.from_pylist([{
                    "slice": number, "team": team, "n": n_words,
                    "weights": weights[at:at + SLICE].tobytes()}])

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(weights, np.float32) * (n / rows["n"].sum())
                    for weights, n in zip(rows["weights"], rows["n"]))
        return pd.DataFrame({"slice": rows["slice"][:1], "team": rows["team"][:1],
                             "n": rows["n"].sum(), "weights": [total.astype(np.float32).tobytes()]})

    schema = "slice bigint, team bigint, n bigint, weights binary"
    found = (documents.coalesce(-(-common.tokens // LEARNED_TOGETHER)).mapInArrow(learn, schema)
             .groupBy("slice", "team").applyInPandas(average, schema)
             .groupBy("slice").applyInPandas(average, schema).toPandas().sort_values("slice"))
    return start.with_weights(np.frombuffer(b"".join(found["weights"]), np.float32))


def _scored(documents: DataFrame, common: CommonWords, model: GatedModel) -> DataFrame:
    """Per document what the common words and the model give, and the other words
    with their number of occurrences."""
    shared = documents.sparkSession.sparkContext.broadcast((common, model))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, model = shared.value
        size, end = held.vocabulary, held.places.get(END, 0)
        logs = np.append(np.log10(held.counts + 1.0), 0)
        for batch in batches:
            if not batch.num_rows:
                continue
            doc_ids, texts, rare, sums = batch.column("doc_id").to_pylist(), [], [], []
            for own in word_lists(batch.column("text")):
                tokens, ends = own.flatten(), _ends(own)
                all_ids = held.ids(tokens)
                missing = np.flatnonzero(all_ids == len(held.counts))
                unheld = tokens.take(pa.array(missing)).view(pa.binary()).to_pylist()
                last = np.searchsorted(missing, ends).tolist()
                for ids, a, b in zip(np.split(all_ids, ends[:-1]), [0, *last], last):
                    rare.append(Counter(unheld[a:b]))
                    outside = ids[ids >= size]
                    sums.append((len(ids), len(ids) - (b - a), logs[ids].sum(),
                                 logs[outside].sum(), len(outside)))
                    texts.append(np.minimum(ids, size))
            lanes = Lanes.of(texts, end)
            found = lanes.sums(model.log_probabilities(lanes)) / np.log(10)
            n_tokens, n_known, log_counts, log_outside, outside = map(np.array, zip(*sums))
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([is_held_out(i) for i in doc_ids]),
                 pa.array(n_tokens), pa.array(n_known), pa.array(log_counts),
                 pa.array(found + log_outside), pa.array(outside),
                 pa.array([list(own) for own in rare], pa.list_(pa.binary())),
                 pa.array([list(own.values()) for own in rare], pa.list_(pa.int32()))],
                ["doc_id", "held_out", "n_tokens", "n_known", "log_counts", "model", "outside",
                 "words", "times"])

    return documents.mapInArrow(score, SCORED)


def scored_documents(documents: DataFrame) -> DataFrame:
    """Every document's logarithm (base 10) of its probability: ``base_score`` by
    smoothed word counts alone, ``score`` by the model.

    Also ``held_out``, ``n_tokens``, ``n_known`` (those met in training) and
    ``train_tokens``. A null text is empty and has only its end. Documents without
    an id are learned from; repeated rows are scored each. Words too rare to be held
    by the tasks get their counts by a join.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                             F.col("text").cast("binary").alias("text"))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        rows.write.parquet(path)
        return spark.read.parquet(path)

    counts = stored(word_counts(texts), "word-counts")
    common = common_words(counts)
    scored = stored(_scored(texts, common, train(texts, common)).withColumn(
        "row", F.monotonically_increasing_id()), "scored")
    rare = (scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("rare"))
            .select("row", F.col("rare.words").alias("word"), F.col("rare.times").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("met"),
                 F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare")))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("met", F.lit(0))).alias("n_known"),
        F.lit(common.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens")
         * float(np.log10(common.tokens + common.distinct + 1))).alias("base_score"),
        (F.col("model") + log_rare - F.col("outside")
         * float(np.log10(common.outside()))).alias("score"))


def perplexity_job(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents by a model learned from most of them."""
    return scored_documents(spark.read.parquet(f"{root}/documents.parquet"))
