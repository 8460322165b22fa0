"""Language identification, repeated stretches and shared turns, against held-out
languages and brute force. All texts and turns here are made up for the tests."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tickerlens.llm import language, repetition, shared_turns

DOCUMENTS = "doc_id bigint, text string, lang string, score string, runs string"
TURNS = "conv_id bigint, turn bigint, role string, text string, size string, depth string"
WORDS = {"en": "the of and to in is that it was for on are with his they at be this from have",
         "de": "der die und den von zu das mit sich des auf für ist im dem nicht ein eine als auch",
         "fr": "le les des en du une que est pour qui dans par plus pas au sur se ce il avec"}


def _text(random, lang, words):
    return " ".join(random.choice(WORDS[lang].split(), words))


def test_language_of_held_out_texts(spark):
    random = np.random.default_rng(4)
    langs = ["en"] * 300 + ["de"] * 60 + ["fr"] * 60
    rows = [(i, _text(random, lang, random.integers(4, 60)), lang, None, None)
            for i, lang in enumerate(langs)]
    odd = [(1000, None, "en"), (1001, "", "de"), (1002, "12 :-) 7", None), (1003, " ", None),
           (1004, "der die das " * 20_000, None), (1004, "for his and", None), (None, "und das ist", None)]
    found = language.identified(
        spark.createDataFrame(rows + [(*row, None, None) for row in odd], DOCUMENTS)).collect()
    assert len(found) == len(rows) + len(odd)
    held_out = [row for row in found if row.held_out and row.doc_id < 1000]
    right = [row.lang_pred == langs[row.doc_id] for row in held_out]
    assert len(held_out) > 60 and np.mean(right) > 0.97
    assert abs(np.mean(right) - np.mean([row.score for row in held_out])) < 0.05
    rest = sorted((-1 if row.doc_id is None else row.doc_id, row.lang_pred)
                  for row in found if row.doc_id is None or row.doc_id >= 1000)
    assert rest == [(-1, "de"), (1000, "und"), (1001, "und"), (1002, "und"), (1003, "und"),
                    (1004, "de"), (1004, "en")]
    assert all(0 <= row.score <= 1 for row in found)


def test_language_without_anything_to_learn_from(spark):
    nothing = spark.createDataFrame([(1, "some text", None, None, None)], DOCUMENTS)
    assert [tuple(row) for row in language.identified(nothing).collect()] == [(1, False, "und", 0.0)]
    assert language.identified(nothing.limit(0)).isEmpty()


def _runs(words):
    """All runs by comparing every word with the one a period later, for every period."""
    runs = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    runs.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted((start, length, period) for (start, length), period in runs.items())


def _repetitive(random):
    words = []
    while len(words) < 120:
        unit = words[-random.integers(1, 20):] if words and random.random() < 0.5 else \
            random.integers(0, random.choice([1, 2, 3, 6]), random.integers(1, 9)).tolist()
        words += unit * random.integers(1, 7)
    return words[:random.integers(1, 200)]


def test_runs_equal_those_of_all_periods():
    random = np.random.default_rng(2)
    for _ in range(1500):
        words = _repetitive(random)
        found = repetition.find_runs(np.array(words, np.int64))
        assert [tuple(run) for run in found.tolist()] == [
            (start, length, period) for start, length, period in sorted(
                _runs(words), key=lambda run: (run[0], run[2]))], words


def test_repetition_digests(spark):
    random = np.random.default_rng(3)
    texts = [None, "", " \n ", "a", "a " * 6, "\ta  b" * 4, "a b c " * 30_000, "x y " * 9] + [
        " ".join(f"w{word}" for word in _repetitive(random)) for _ in range(60)] * 2
    rows = [(i % 70, text, None, None, None) for i, text in enumerate(texts)]
    expected = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        runs = [(0, 90_000, 3)] if len(words) == 90_000 else _runs(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        start, length, period = min(runs, key=lambda run: (-run[1] / run[2], run[0], run[2]),
                                    default=(None, None, None))
        expected.append((
            doc_id, len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest(),
            hashlib.sha256(b" ".join(word for i, word in enumerate(words)
                                     if i not in dropped)).hexdigest()))
    found = repetition.repetition_digests(spark.createDataFrame(rows, DOCUMENTS))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))
    assert repetition.repetition_digests(spark.createDataFrame([], DOCUMENTS)).isEmpty()


def _tree(talks):
    members, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in talks.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
            if depth:
                below[turns[:depth - 1]].add(turns[:depth])
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[child] for child in below[node]) or 1
        saved[node] = sum(saved[child] for child in below[node]) + (
            (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    ends = lambda node: ",".join(str(i) for i in sorted(members[node]) if talks[i] == node)
    return sorted(
        (min(members[node]), len(node), min(members[node[:-1]]) if node else -1,
         len(members[node]), len(below[node]), leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest()) for node in members)


@pytest.mark.parametrize("shard_turns", [1_000_000, 60, 5])
def test_shared_turns(spark, shard_turns):
    random = np.random.default_rng(5)
    rows = [(7, None, "user", "first"), (7, 1, None, None), (7, 1, None, ""), (7, 1, "a", "é" * 9),
            (None, 1, "user", "of no conversation")]
    for conv_id in range(100, 260):
        # A third of the conversations are alike, and one is very long.
        turns = [0, 0, 1] if conv_id % 3 == 0 else random.integers(0, 3, 300 if conv_id == 200 else
                                                                  random.integers(1, 9))
        rows += [(conv_id, turn, "user", f"text {said}") for turn, said in enumerate(turns)]
    talks = defaultdict(list)
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks[conv_id].append((-1 if turn is None else turn, role or "", text or ""))
    expected = {conv_id: tuple(turn[1:] for turn in sorted(turns)) for conv_id, turns in talks.items()}
    expected |= {1: (), 2: ()}
    table = shared_turns.conversations(spark.createDataFrame(
        [(*(None if value is None else int(value) if isinstance(value, np.integer) else value
            for value in row), "own", "own") for row in rows], TURNS))
    without_turns = spark.createDataFrame([(1, []), (2, [])], table.schema)
    found = shared_turns.tree_digests(table.unionByName(without_turns), shard_turns)
    assert sorted(tuple(-1 if value is None else value for value in row)
                  for row in found.collect()) == _tree(expected)


def test_no_conversations_have_no_tree(spark):
    table = shared_turns.conversations(spark.createDataFrame([], TURNS))
    assert shared_turns.tree_digests(table).isEmpty()
