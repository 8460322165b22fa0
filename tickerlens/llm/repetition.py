"""Repeating stretches of words in texts, found by string synchronising sets.

A run is a stretch of words with smallest period q, at least four periods long, that
cannot be extended. Runs whose period lies between a power of two t and 2t are found
together. Of every t + 1 neighbouring places the one whose next t words hash lowest
marks a place of the set, so equal surroundings mark equal places. In a run, a marked
place and the next one with equal surroundings lie one period apart: the pair proposes
the period, and comparing words gives the run's ends. Places inside runs of much
smaller periods would all hash alike; such runs are known from smaller t and left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PERIODS = 4
SHORTEST = 6
BATCH_WORDS = 200_000
NEVER = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hashes."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def _window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, from the minima of whole blocks' ends."""
    blocks = np.concatenate([values, np.full(-len(values) % width, NEVER)]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    last = len(values) - width + 1
    return np.minimum(after[:last], before[width - 1:width - 1 + last])


def _equal_words(words: np.ndarray, start: int, period: int, step: int) -> int:
    """How many words from ``start`` on, in steps of 1 or -1, equal the word one
    period later."""
    count, chunk = 0, 64
    while True:
        at = start + step * count
        size = min(chunk, len(words) - period - at if step > 0 else at + 1)
        if size <= 0:
            return count
        here = slice(at, at + size) if step > 0 else slice(at - size + 1, at + 1)
        unequal = np.flatnonzero((words[here] != words[here.start + period:here.stop + period])[::step])
        if len(unequal):
            return count + int(unequal[0])
        count, chunk = count + size, chunk * 4


def find_runs(words: np.ndarray, longest: int | None = None) -> np.ndarray:
    """All runs of ``words``, whole numbers that stand for words, as rows of start,
    length and period, in order. No run is longer than ``longest``."""
    longest = len(words) if longest is None else longest
    runs: list[tuple[int, int, int]] = []
    hashes, width = _mixed(words.astype(np.uint64) + np.uint64(1)), 1
    while PERIODS * width <= longest:
        # hashes[i] stands for the words i to i + width, surroundings[i] for twice as many.
        surroundings = _mixed(hashes[:-width] * np.uint64(0x9E3779B97F4A7C15) + hashes[width:])
        marks = hashes.copy()
        for start, length, period in runs:
            if PERIODS * period <= width <= length:
                marks[start:start + length - width + 1] = NEVER
        lowest = _window_minima(marks, width + 1)
        here = len(lowest)
        marked = np.flatnonzero((lowest != NEVER)
                                & ((lowest == marks[:here]) | (lowest == marks[width:width + here])))
        order = marked[np.argsort(surroundings[marked], kind="stable")]
        gaps = np.diff(order)
        proposed = np.flatnonzero((surroundings[order[1:]] == surroundings[order[:-1]])
                                  & (gaps >= width) & (gaps < 2 * width))
        ends: dict[int, int] = {}
        for start, period in sorted(zip(order[proposed].tolist(), gaps[proposed].tolist())):
            if start < ends.get(period, 0):
                continue
            first = start - _equal_words(words, start - 1, period, -1)
            ends[period] = start + _equal_words(words, start, period, 1)
            length = ends[period] + period - first
            if length >= PERIODS * period:
                runs.append((first, length, period))
        hashes, width = surroundings, 2 * width
    found = np.array(sorted(runs, key=lambda run: (run[0], run[2])), np.int64).reshape(-1, 3)
    return found[found[:, 1] >= SHORTEST]


def _described(texts: list[bytes]) -> Iterator[tuple[np.ndarray, bytes]]:
    """The runs of each text and the text without their repeats."""
    split = [text.split() for text in texts]
    sizes = np.array([len(words) for words in split], np.int64)
    numbers = pa.array([word for words in split for word in words], pa.binary()) \
        .dictionary_encode().indices.to_numpy().astype(np.int64)
    # A number of its own after each text keeps runs inside texts.
    ends = np.cumsum(sizes)
    joined = np.insert(numbers, ends, len(numbers) + np.arange(len(texts)))
    starts = ends - sizes + np.arange(len(texts))
    runs = find_runs(joined, int(sizes.max(initial=0)))
    owners = np.searchsorted(starts, runs[:, 0], side="right") - 1
    for text, words in enumerate(split):
        own = runs[slice(*np.searchsorted(owners, [text, text + 1]))] - [starts[text], 0, 0]
        if len(own):
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own, b" ".join(words)


def repetitions(documents: DataFrame) -> DataFrame:
    """For every row its ``doc_id``, its ``runs``, ordered by start and period, and
    ``collapsed``: its words, one space apart, without those that a run holds after
    its first period.

    Words are what stands between ASCII white space, numbered from 0. A run has at least
    six words. Null and empty texts have no runs and collapse to an empty text; repeated
    rows and ids are described one by one.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0)
            sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
            # About so many words together; a longer text is on its own.
            parts = np.flatnonzero(np.diff(sizes // (6 * BATCH_WORDS), prepend=0)).tolist()
            for start, end in zip([0, *parts], [*parts, batch.num_rows]):
                part = batch.slice(start, end - start)
                found = list(_described([text or b"" for text in part.column("text").to_pylist()]))
                runs = np.concatenate([np.zeros((0, 3), np.int64), *(runs for runs, _ in found)])
                offsets = np.cumsum([0, *(len(runs) for runs, _ in found)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
                         [pa.array(column) for column in runs.T], ["start", "length", "period"])),
                     pa.array([text for _, text in found], pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])

    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        describe, "doc_id bigint, runs array<struct<start: bigint, length: bigint, "
                  "period: bigint>>, collapsed string")


def strongest_run(runs: str = "runs") -> Column:
    """The run with the most periods; of several the first, then that of least period."""
    return F.array_min(F.transform(runs, lambda run: F.struct(
        (-run["length"] / run["period"]).alias("order"), run["start"].alias("start"),
        run["period"].alias("period"), run["length"].alias("length"))))


def repetition_digests(documents: DataFrame) -> DataFrame:
    """Per row the number of runs, the strongest run and SHA-256 digests of the list
    of runs and of the collapsed text."""
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return repetitions(documents).withColumn("best", strongest_run()).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length",
        "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
