"""Sparse features of whole texts for the linear-time classifiers: hashed words
and coarse structure statistics. Every text has at least the statistics."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

WORD_BITS = 17
WORDS = 1 << WORD_BITS
LEVELS = 16
STATISTICS = 8
SIZE = WORDS + STATISTICS * LEVELS

# Classes of bytes: 0 other, 1 upper case, 2 lower case or beyond ASCII, 3 digit, 4 blank.
_CLASSES = np.zeros(256, np.uint8)
_CLASSES[65:91], _CLASSES[97:123], _CLASSES[48:58] = 1, 2, 3
_CLASSES[128:] = 2
_CLASSES[[9, 10, 11, 12, 13, 32]] = 4


@dataclass
class Rows:
    """Texts as lists of feature numbers and values, one after the other;
    ``starts`` has where each begins, ``words`` the texts' word counts."""

    numbers: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    words: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of what each of its features has in ``values``."""
        return np.add.reduceat(values, self.starts, axis=0)

    def sizes(self) -> np.ndarray:
        return np.diff(np.append(self.starts, len(self.numbers)))


def _statistics(text: bytes, counts: Counter, n_words: int) -> list[float]:
    """Each between 0 and 1."""
    other, upper, lower, digits, blank = np.bincount(
        _CLASSES[np.frombuffer(text, np.uint8)], minlength=5).tolist()
    lines = text.split(b"\n")
    share = lambda part, whole: part / whole if whole else 0.0
    return [share(upper, upper + lower), share(digits, len(text)),
            min(1.0, 4 * share(other, len(text) - blank)),
            share(len(counts), n_words), share(max(counts.values(), default=0), n_words),
            min(1.0, share(len(text) - blank, n_words) / 16), share(len(set(lines)), len(lines)),
            min(1.0, np.log2(n_words + 1) / 16)]


def text_features(texts: Iterable[str | None]) -> Rows:
    """Features of whole texts; a null text counts as empty. A word's value falls
    with the number of different words, so that long and short texts compare."""
    numbers, values, sizes, words = [], [], [], []
    for text in texts:
        raw = (text or "").encode("utf-8", "replace")
        tokens = raw.lower().split()
        counts = Counter(tokens)
        hashed = np.fromiter(map(zlib.crc32, counts), np.int64, len(counts)) & (WORDS - 1)
        found = np.fromiter(counts.values(), np.float32, len(counts))
        weight = 1 + np.log(found)
        levels = np.minimum((np.array(_statistics(raw, counts, len(tokens))) * LEVELS).astype(int),
                            LEVELS - 1)
        numbers += [hashed, WORDS + LEVELS * np.arange(STATISTICS) + levels]
        values += [weight / max(1.0, float(np.sqrt((weight ** 2).sum()))),
                   np.ones(STATISTICS, np.float32)]
        sizes.append(len(counts) + STATISTICS)
        words.append(len(tokens))
    if not sizes:
        return Rows(*(np.zeros(0, kind) for kind in (np.int64, np.float32, np.int64, np.int64)))
    return Rows(np.concatenate(numbers), np.concatenate(values).astype(np.float32),
                np.concatenate([[0], np.cumsum(sizes)[:-1]]), np.array(words))


def slices(rows, size: int = 1_000) -> Iterable:
    """A long column or table in parts, whose features fit into memory together."""
    return (rows[start:start + size] for start in range(0, len(rows), size))


def batches(rows: Rows, size: int, seed: int) -> Iterable[tuple[np.ndarray, Rows]]:
    """The texts in random order, ``size`` at a time, with their places."""
    order, sizes = np.random.default_rng(seed).permutation(len(rows.starts)), rows.sizes()
    for start in range(0, len(order), size):
        chosen = order[start:start + size]
        ends = np.cumsum(sizes[chosen])
        first = ends - sizes[chosen]
        at = np.repeat(rows.starts[chosen] - first, sizes[chosen]) + np.arange(ends[-1])
        yield chosen, Rows(rows.numbers[at], rows.values[at], first, rows.words[chosen])
