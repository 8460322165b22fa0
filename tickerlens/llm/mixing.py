"""Mixing documents to target weights when they belong to domains only in part.

A classifier learned from a table of labelled documents gives every document a
probability for each domain. Projected gradient descent then finds a rate for
each document such that the expected tokens of each domain meet their target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.features import SIZE, WORDS, Rows, batches, slices, text_features
from tickerlens.session import stored

TRAINING_ROWS = 12_000
SEEN_IN = 20
TOLERANCE = 1e-3
LEAST_GAIN = 0.02
# Shares of the mix's tokens: mostly sound text, some weak text, hardly any abuse.
WEIGHTS = {"sound": 0.96, "weak": 0.03, "toxic": 0.01}


def domains(labels: DataFrame) -> DataFrame:
    """The labelled table's domains: toxic text, weak text and the sound rest.
    Rows that lack one of the labels are left out."""
    return labels.where("toxic IS NOT NULL AND quality IS NOT NULL AND doc_id IS NOT NULL").select(
        "doc_id", F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "weak")
        .otherwise("sound").alias("domain"))


def _present(rows: Rows) -> Rows:
    """Words count as present or absent: one insult marks a text of any length."""
    return Rows(rows.numbers, np.ones_like(rows.values), rows.starts, rows.words)


def _posteriors(rows: Rows, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    margins = rows.sums(weights[rows.numbers]) + bias
    odds = np.exp(margins - margins.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit(rows: Rows, labels: np.ndarray, n_domains: int, steps: int = 600,
        rate: float = 0.1, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Softmax regression in about ``steps`` steps, so that short tables are gone
    through more often; words seen in under SEEN_IN texts have no weight."""
    weights, seen = np.zeros((SIZE, n_domains)), np.full((SIZE, n_domains), 1e-3)
    bias = np.log((np.bincount(labels, minlength=n_domains) + 1) / (len(labels) + n_domains))
    known = np.bincount(rows.numbers, minlength=SIZE) >= SEEN_IN
    known[WORDS:] = True
    for epoch in range(-(-128 * steps // len(labels)) if len(labels) else 0):
        for chosen, part in batches(rows, 128, seed + epoch):
            errors = _posteriors(part, weights, bias)
            errors[np.arange(len(chosen)), labels[chosen]] -= 1
            used, place = np.unique(part.numbers, return_inverse=True)
            sizes = part.sizes()
            for k in range(n_domains):
                step = np.bincount(place, np.repeat(errors[:, k], sizes), len(used)) / len(chosen)
                step = (step + 1e-4 * weights[used, k]) * known[used]
                seen[used, k] += step ** 2
                weights[used, k] -= rate * step / np.sqrt(seen[used, k])
    return weights.astype(np.float32), bias


def membership(documents: DataFrame, labelled: DataFrame, names: list[str],
               training_rows: int = TRAINING_ROWS) -> Column:
    """Each text's word count and probability for each of ``names``, as a struct.

    Learns from at most ``training_rows`` rows of ``labelled`` (doc_id, domain) whose
    documents are there, chosen by a hash of their ids. A domain without such rows is never likely.
    """
    chosen = (labelled.where(F.col("domain").isin(names))
              .join(documents.select("doc_id"), "doc_id", "left_semi")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(training_rows))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = text_features(frame["text"])
            yield pd.DataFrame({"doc_id": frame["doc_id"], "domain": frame["domain"],
                                "numbers": np.split(rows.numbers.astype("int32"), rows.starts[1:])})

    found = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .mapInPandas(features, "doc_id bigint, domain string, numbers array<int>")
             # An id may stand in many rows, so the joined rows are bounded as well.
             .orderBy(F.xxhash64("doc_id"), "doc_id", "domain", F.xxhash64("numbers"))
             .limit(training_rows).toArrow().to_pandas()
             .sort_values(["doc_id", "domain"], ignore_index=True, kind="stable"))
    sizes = found["numbers"].map(len).to_numpy(np.int64)
    numbers = np.concatenate([np.zeros(0, np.int64), *found["numbers"]]).astype(np.int64)
    rows = Rows(numbers, np.ones(len(numbers), np.float32), sizes.cumsum() - sizes, sizes)
    learned = fit(rows, found["domain"].map(names.index).to_numpy(int), len(names))
    shared = documents.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf("n_tokens bigint, shares array<double>")
    def posteriors(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = []
            for part in slices(texts):
                rows = _present(text_features(part))
                found += zip(rows.words, _posteriors(rows, *shared.value))
            yield pd.DataFrame(found, columns=["n_tokens", "shares"])

    return posteriors("text")


def fit_rates(members: DataFrame, weights: dict[str, float], most: float = 1.0) -> list[np.ndarray]:
    """The steps of projected gradient descent for least squares between expected
    domain tokens and targets; ``rate`` turns them into a document's rate.

    Rates start at 1 and stay between 0 and ``most``. The mix is as large as the
    domain of the largest weight allows; others that fall short are used whole.
    Each step is one aggregation over all documents; it is scaled by the domains'
    overlap, so a few steps settle it. They end when the targets are met or a step
    no longer brings the totals nearer to them.
    """
    wanted = np.array(list(weights.values())) / sum(weights.values())
    k = len(wanted)
    tokens = [F.col("n_tokens") * F.col("shares")[i] for i in range(k)]
    available = np.array([value or 0 for value in members.agg(*(
        F.sum(column) for column in tokens)).first()], float)
    total = most * available[wanted.argmax()] / wanted.max()
    goals = np.minimum(total * wanted, most * available)
    steps: list[np.ndarray] = []
    nearest = np.inf
    while total:
        now = rate(steps, most)
        free = ((now > 0) & (now < most)).cast("int") if steps else F.lit(1)
        found = np.array([value or 0 for value in members.agg(
            *(F.sum(now * column) for column in tokens),
            *(F.sum(free * column * F.col("shares")[j]) for column in tokens for j in range(k)),
            *(F.sum(column * F.col("shares")[j]) for column in tokens for j in range(k)),
        ).first()], float)
        off = found[:k] - goals
        distance = float(np.sqrt((off ** 2).sum()))
        if distance > (1 - LEAST_GAIN) * nearest:
            return steps[:-1]
        if distance <= TOLERANCE * total:
            break
        nearest = distance
        free_overlap, overlap = found[k:k + k * k].reshape(k, k), found[k + k * k:].reshape(k, k)
        # Documents at a bound may leave it, so they count a little.
        steps.append(np.linalg.lstsq(0.8 * free_overlap + 0.2 * overlap, off, rcond=None)[0])
    return steps


def rate(steps: list[np.ndarray], most: float = 1.0) -> Column:
    """A document's rate after these steps, from its ``shares``."""
    now = F.lit(1.0)
    for step in steps:
        change = sum((F.col("shares")[i] * float(value) for i, value in enumerate(step)), F.lit(0.0))
        now = F.greatest(F.lit(0.0), F.least(F.lit(float(most)), now - change))
    return now


def copies(rate_column: str = "rate") -> Column:
    """How often to take a document: its rate, rounded up or down by a draw that
    depends on its id alone."""
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / F.lit(1 << 30)
    return F.floor(F.col(rate_column) + draw).cast("int")


def mixed_documents(documents: DataFrame, labelled: DataFrame,
                    weights: dict[str, float] | None = None,
                    kept: list[str] | None = None) -> DataFrame:
    """Per row ``document`` (the columns ``kept``, by default all, as a struct),
    ``n_tokens``, ``shares`` by domain in the order of ``weights``, ``rate`` and
    ``copies``. Null and empty texts have no tokens and don't change the mix.
    Repeated rows count each. Documents are classified once and written with their
    shares; the steps towards the targets read only the shares."""
    weights = weights or WEIGHTS
    judged = stored(documents.select(
        F.struct(*(documents[name] for name in kept or documents.columns)).alias("document"),
        "doc_id", membership(documents, labelled, list(weights)).alias("found"))
        .select("document", "doc_id", "found.n_tokens", "found.shares"), "mixing")
    steps = fit_rates(judged, weights)
    return judged.withColumn("rate", rate(steps)).withColumn("copies", copies())


def mixing_job(spark: SparkSession, root: str) -> DataFrame:
    """Every document's domain shares, rate and number of copies in the mix."""
    mixed = mixed_documents(spark.read.parquet(f"{root}/documents.parquet"),
                            domains(spark.read.parquet(f"{root}/labels.parquet")),
                            kept=["doc_id"])
    return mixed.select("doc_id", "n_tokens", *(
        F.col("shares")[i].alias(name) for i, name in enumerate(WEIGHTS)), "rate", "copies")


def mix(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents of the mix, all columns kept, as often as it takes them."""
    return (mixed_documents(documents, domains(labels)).where("copies > 0")
            .select(F.explode(F.array_repeat("document", F.col("copies"))).alias("document"))
            .select("document.*"))
