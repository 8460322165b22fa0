"""Language identification: multinomial logistic regression on TF-IDF weighted
character n-grams.

The weights are learned by following the regularised leader with an elastic net,
which leaves most of them at zero. A temperature found on texts kept back from the
fit turns the model's margins into honest probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.features import Rows, batches
from tickerlens.llm.quality import held_out

BITS = 16
SIZE = 1 << BITS
LONGEST = 3
TRAINING_ROWS = 4_000
EPOCHS = 3
UNKNOWN = "und"


def ngrams(text: str) -> np.ndarray:
    """The hashed n-grams of one to three characters of a whole text, repeats
    included. Case doesn't matter; digits and ASCII marks count as blanks."""
    characters = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").copy()
    characters[characters < 65] = 32
    hashed, found = np.zeros(len(characters), np.uint32), []
    for n in range(LONGEST):
        hashed = (hashed[:len(characters) - n] + characters[n:] + np.uint32(1)) \
            * np.uint32(0x9E3779B1)
        found.append(hashed >> np.uint32(32 - BITS))
        # Mixing in the high bits keeps the order of characters in the hash.
        hashed = hashed[:-1] ^ hashed[:-1] >> np.uint32(15)
    return np.concatenate(found)


@dataclass
class LanguageModel:
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def margins(self, rows: Rows) -> np.ndarray:
        return self.bias + rows.sums(self.weights[rows.numbers] * rows.values[:, None])

    def best(self, texts: pd.Series) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and its probability."""
        margins = np.empty((len(texts), len(self.languages)))
        weights = self.weights * self.rarity[:, None]
        for row, text in enumerate(texts):
            margins[row] = self.bias + 100 * weights[ngrams(text)].mean(axis=0)
        chances = softmax(margins / self.temperature)
        best = chances.argmax(axis=1)
        return [self.languages[i] for i in best], chances[np.arange(len(best)), best].tolist()


def softmax(margins: np.ndarray) -> np.ndarray:
    raised = np.exp(margins - margins.max(axis=1, keepdims=True))
    return raised / raised.sum(axis=1, keepdims=True)


def fit(rows: Rows, classes: np.ndarray, languages: list[str], rarity: np.ndarray,
        step: float = 0.3, absolute: float = 0.02, squared: float = 0.02,
        epochs: int = EPOCHS, seed: int = 5) -> LanguageModel:
    """Fit to texts whose values are counts per hundred n-grams times ``rarity``.
    Weights whose summed slopes stay within ``absolute`` are zero."""
    shape = (len(rarity), len(languages))
    model = LanguageModel(languages, rarity, np.zeros(shape, np.float32), np.zeros(len(languages)))
    slopes, squares = np.zeros(shape), np.zeros(shape)
    for epoch in range(epochs):
        for chosen, part in batches(rows, 32, seed + epoch):
            error = softmax(model.margins(part))
            error[np.arange(len(chosen)), classes[chosen]] -= 1
            model.bias -= step * error.mean(axis=0)
            used, place = np.unique(part.numbers, return_inverse=True)
            owner = np.repeat(np.arange(len(chosen)), part.sizes())
            for language in range(len(languages)):
                slope = np.bincount(place, error[owner, language] * part.values, len(used)) \
                    / len(chosen)
                old = squares[used, language]
                squares[used, language] = new = old + slope ** 2
                slopes[used, language] += slope - (np.sqrt(new) - np.sqrt(old)) / step \
                    * model.weights[used, language]
                total = slopes[used, language]
                model.weights[used, language] = np.where(
                    np.abs(total) <= absolute, 0,
                    (np.sign(total) * absolute - total) / ((0.1 + np.sqrt(new)) / step + squared))
    return model


def calibrated(model: LanguageModel, rows: Rows, classes: np.ndarray) -> LanguageModel:
    """Set the temperature under which the true languages of ``rows`` are likeliest,
    had there been one more text, of no known language. It keeps a model without
    errors from being sure of everything."""
    if len(classes) and len(model.languages) > 1:
        margins = model.margins(rows)
        truth = np.full(margins.shape, 1 / (len(classes) + 1) / len(model.languages))
        truth[np.arange(len(classes)), classes] += len(classes) / (len(classes) + 1)
        loss = lambda heat: -(truth * np.log(softmax(margins / heat) + 1e-12)).sum()
        model.temperature = float(min(np.geomspace(0.05, 20, 121), key=loss))
    return model


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of all texts each n-gram occurs, and how many texts there are."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found, here, texts = np.zeros(SIZE + 1, np.int64), np.zeros(SIZE, np.uint8), 0
        for frame in frames:
            for text in frame["text"]:
                here[:] = 0
                here[ngrams(text)] = 1
                found[:SIZE] += here
                texts += 1
        found[SIZE] = texts
        used = np.flatnonzero(found)
        yield pd.DataFrame({"ngram": used, "texts": found[used]})

    counts = (texts.select("text").mapInPandas(count, "ngram bigint, texts bigint")
              .groupBy("ngram").agg(F.sum("texts").alias("texts")).toPandas())
    frequencies = np.zeros(SIZE + 1, np.int64)
    frequencies[counts["ngram"]] = counts["texts"]
    return frequencies[:SIZE], int(frequencies[SIZE])


def train(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel | None:
    """Learn from texts with a language, held-out ones left aside. How rare an n-gram
    is comes from all of them. The weights come from about ``training_rows``, chosen
    by a hash of their ids: an equal share for each language, or all it has. A tenth of
    them sets the temperature.

    Of rows with one id the smallest language and text count. Without any text to
    learn from there is no model.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                            & has_letter() & ~held_out()).select("doc_id", "lang", "text")
    frequencies, texts = document_frequencies(known)
    if not texts:
        return None
    sizes = known.groupBy("lang").count()
    share = training_rows / sizes.count()
    # Each language's part of all hash values, in millionths; the model has more of each.
    part = sizes.select("lang", F.ceil(share * 1e6 / F.col("count")).alias("part"))
    chosen = (known.join(F.broadcast(part), "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(10 ** 6)) < F.col("part"))
              .groupBy("doc_id").agg(F.min(F.struct("lang", "text")).alias("known"))
              .select("doc_id", "known.lang", "known.text"))

    def features(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            counted = [np.unique(ngrams(text), return_counts=True) for text in frame["text"]]
            yield pd.DataFrame({
                "doc_id": frame["doc_id"], "lang": frame["lang"],
                "numbers": [numbers.astype(np.int32) for numbers, _ in counted],
                "values": [(100 * counts / counts.sum()).astype(np.float32)
                           for _, counts in counted]})

    found = chosen.mapInPandas(features, "doc_id bigint, lang string, numbers array<int>, "
                                         "values array<float>").toPandas().sort_values("doc_id")
    languages = sorted(found["lang"].unique())
    classes = np.searchsorted(languages, found["lang"])
    rarity = (np.log((texts + 1) / (frequencies + 1)) + 1).astype(np.float32)

    def rows(chosen: np.ndarray) -> Rows:
        part = found[chosen]
        sizes = part["numbers"].str.len().to_numpy(np.int64)
        numbers = np.concatenate([*part["numbers"], np.zeros(0, np.int32)]).astype(np.int64)
        values = np.concatenate([*part["values"], np.zeros(0, np.float32)]) * rarity[numbers]
        return Rows(numbers, values, np.cumsum(sizes) - sizes, np.zeros(len(sizes), int))

    kept_back = np.arange(len(found)) % 10 == 9
    model = fit(rows(~kept_back), classes[~kept_back], languages, rarity)
    return calibrated(model, rows(kept_back), classes[kept_back])


def has_letter(text: str = "text") -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def identified(documents: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score``, its probability, of every
    row, repeated ones included. Texts that are null or have no letter are ``und``
    with score 0, and so is every text where none has a language to learn from."""
    model = train(documents, training_rows)
    prediction = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if model:
        shared = documents.sparkSession.sparkContext.broadcast(model)

        @F.pandas_udf("lang string, score double")
        def predict(columns: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in columns:
                languages, scores = shared.value.best(texts.fillna(""))
                yield pd.DataFrame({"lang": languages, "score": scores})

        prediction = F.when(has_letter(), predict("text")).otherwise(prediction)
    return (documents.select("doc_id", held_out().alias("held_out"), prediction.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))


def language_job(spark: SparkSession, root: str) -> DataFrame:
    """Predict the language of all documents, learning from the stated ones."""
    return identified(spark.read.parquet(f"{root}/documents.parquet"))
