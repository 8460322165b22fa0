"""A small gated recurrent language model in numpy.

The output is factored: first the class of the next word, then yes-no choices that
halve the class until one word is left, so a word costs about the logarithm of its
class's size. Class 0 holds all words outside the vocabulary; what happens within
it is left to the caller. Texts run side by side in lanes, and a lane's state
carries over from window to window until its text ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable
from dataclasses import dataclass, fields

import numpy as np

HIDDEN = 16
LANES = 512
WINDOW = 32


def _with_one(states: np.ndarray) -> np.ndarray:
    """A last column of ones, which meets the bias."""
    return np.concatenate([states, np.ones((len(states), 1), np.float32)], axis=1)


def _logits(states: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row for each state. Softmax only needs its rows' maxima taken off where the
    exponentials could leave the range of floats; states lie between -1 and 1."""
    logits = states @ weights.T
    if np.abs(weights).sum(axis=1).max() > 60:
        logits -= logits.max(axis=1, keepdims=True)
    return logits


def _exp_sums(logits: np.ndarray) -> np.ndarray:
    """Turns the logits into their exponentials and returns each row's sum."""
    return np.exp(logits, out=logits) @ np.ones(logits.shape[1], np.float32)


def _log_shares(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """For each state the logarithm of the chosen row's share in softmax."""
    logits = _logits(states, weights)
    picked = logits[np.arange(len(chosen)), chosen]
    return picked - np.log(_exp_sums(logits))


def _slopes(states: np.ndarray, weights: np.ndarray, chosen: np.ndarray,
            total: int) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the mean loss over ``total`` words: of the weights, and of the states."""
    off = _logits(states, weights)
    off *= (1 / (_exp_sums(off) * np.float32(total)))[:, None]
    off.ravel()[np.arange(0, off.size, len(weights)) + chosen] -= np.float32(1 / total)
    return off.T @ states, off @ weights


def _sums(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and each one's sum of rows. Equal keys stand together. Most stand
    alone, and only the others' rows are added."""
    firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(firsts, len(keys)))
    sums, many = rows.take(firsts, axis=0), np.flatnonzero(sizes > 1)
    if len(many):
        shared = rows.take(np.flatnonzero(np.repeat(sizes > 1, sizes)), axis=0)
        sums[many] = np.add.reduceat(shared, np.cumsum(sizes[many]) - sizes[many], axis=0)
    return keys[firsts], sums


def _halves(counts: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Halve each class by its words' counts until every word stands alone. A cut is named
    by the first word after it. Returns each word's cuts, one row for each halving and 0
    where none is left, and for every cut the count after it by the count before it."""
    word, below = np.arange(len(counts)), np.append(0.0, np.cumsum(counts))
    kind = np.searchsorted(bounds, word, side="right")
    first, last = bounds[kind - 1], bounds[np.minimum(kind, len(bounds) - 1)]
    rows, odds = [], np.ones(len(counts))
    while (parted := last - first > 1).any():
        middle = np.searchsorted(below, (below[first] + below[last]) / 2)
        cut = np.where(parted, np.maximum(np.minimum(middle, last - 1), first + 1), 0)
        a, b, c = (below[place[parted]] for place in (first, cut, last))
        odds[cut[parted]] = (c - b) / (b - a)
        rows.append(cut)
        first, last = (np.where(parted & (word >= cut), cut, first),
                       np.where(parted & (word < cut), cut, last))
    return np.array(rows, np.int32).reshape(len(rows), len(counts)), odds


@dataclass
class Lanes:
    """Texts laid side by side, time first: the word before each word (``previous``),
    the word itself (``word``, -1 where a lane is empty) and where texts begin.
    ``texts`` orders the texts as they lie in the lanes, ``starts`` has their places."""

    previous: np.ndarray
    word: np.ndarray
    begins: np.ndarray
    texts: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, texts: list[np.ndarray], end: int, most: int = LANES) -> Lanes:
        """From texts of at least one word, each closed by the word ``end``."""
        sizes = np.array([len(text) for text in texts])
        lanes = int(max(1, min(most, sizes.sum() // sizes.max())))
        loads: list[tuple[int, int]] = [(0, lane) for lane in range(lanes)]
        held: list[list[int]] = [[] for _ in range(lanes)]
        for text in np.argsort(-sizes, kind="stable").tolist():
            load, lane = loads[0]
            held[lane].append(text)
            heapq.heapreplace(loads, (load + int(sizes[text]), lane))
        length = max(load for load, _ in loads)
        word = np.full((lanes, length), -1, np.int32)
        starts = []
        for lane, own in enumerate(held):
            ends = np.cumsum(sizes[own])
            word[lane, :ends[-1] if own else 0] = np.concatenate([texts[i] for i in own]) \
                if own else 0
            starts.append(lane * length + ends - sizes[own])
        starts = np.concatenate(starts)
        begins = np.zeros(word.size, bool)
        begins[starts] = True
        previous = np.roll(word.ravel(), 1)
        previous[starts] = end
        time_first = lambda flat: np.ascontiguousarray(flat.reshape(word.shape).T)
        return cls(time_first(previous), time_first(word), time_first(begins),
                   np.concatenate([np.array(own, int) for own in held]), starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Each text's sum of ``values``, laid out as ``word``."""
        out = np.zeros(len(self.texts))
        out[self.texts] = np.add.reduceat(values.T.ravel().astype(float), self.starts)
        return out


@dataclass
class GatedModel:
    """``gates`` has what each previous word adds to the three gates, its last row
    serving words outside the vocabulary. ``classes`` and ``words`` end with the bias.
    ``bounds`` are the classes' first words. ``cuts`` has the choices that lead to each
    word within its class; the row of ``words`` with a cut's number speaks for the words
    from there on."""

    gates: np.ndarray
    state: np.ndarray
    classes: np.ndarray
    words: np.ndarray
    bounds: np.ndarray
    cuts: np.ndarray

    @classmethod
    def start(cls, counts: np.ndarray, others: float, seed: int = 7) -> GatedModel:
        """From the vocabulary's counts, about most frequent first, and the count of all
        other words: before training it predicts just these shares."""
        size, random = len(counts), np.random.default_rng(seed)
        # Classes are about equally frequent, so the most frequent words have their own.
        reach = np.cumsum(counts + 1.0)
        ends = np.linspace(0, reach[-1] if size else 0, int(np.ceil(np.sqrt(size) / 4)) + 1)[1:-1]
        bounds = np.unique([0, *np.searchsorted(reach, ends), size])
        masses = [others + 1, *(counts[a:b].sum() + 1 for a, b in zip(bounds, bounds[1:]))]
        cuts, odds = _halves(counts + 1.0, bounds)
        small = lambda *shape: random.standard_normal(shape, np.float32) * np.float32(0.1)
        biased = lambda weights, shares: np.column_stack([weights, np.log(shares)]).astype(np.float32)
        return cls(small(size + 1, 3 * HIDDEN), small(HIDDEN, 3 * HIDDEN),
                   biased(small(len(bounds), HIDDEN) / 10, masses),
                   biased(small(size, HIDDEN) / 10, odds), bounds, cuts)

    def _given(self, previous: np.ndarray) -> np.ndarray:
        """What the previous words add to the gates: time, gate, lane."""
        return np.ascontiguousarray(self.gates.take(previous, axis=0).transpose(0, 2, 1))

    def _advance(self, hidden: np.ndarray, given: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state, and what led to it. Lanes come last; ``state`` is transposed."""
        own = state @ hidden
        both = given[:2 * HIDDEN] + own[:2 * HIDDEN]
        both *= np.float32(0.5)
        np.tanh(both, out=both)
        both += 1
        both *= np.float32(0.5)
        keep, reset, own = both[:HIDDEN], both[HIDDEN:], own[2 * HIDDEN:]
        fresh = reset * own
        fresh += given[2 * HIDDEN:]
        np.tanh(fresh, out=fresh)
        after = hidden - fresh
        after *= keep
        after += fresh
        return after, keep, reset, fresh, own

    def _kinds(self, word: np.ndarray) -> np.ndarray:
        return np.where(word >= len(self.words), 0, np.searchsorted(self.bounds, word, side="right"))

    def _choices(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The choices that lead to some words, which ascend: the word's place, the cut, and
        where each halving starts. Equal cuts stand together."""
        inside = int(np.searchsorted(word, len(self.words)))
        cuts = self.cuts.take(word[:inside], axis=1).ravel()
        there = np.flatnonzero(cuts)
        starts = np.searchsorted(there, np.arange(len(self.cuts) + 1) * inside)
        return there % max(inside, 1), cuts[there], starts

    def log_probabilities(self, lanes: Lanes, words: int = 1 << 12) -> np.ndarray:
        """Natural logarithm of each word's probability given all before it in its
        text; for words outside the vocabulary, that of being one of them. The output is computed
        for about ``words`` words at a time."""
        length, width = lanes.word.shape
        window = max(1, words // width)
        found = np.zeros((length, width), np.float32)
        hidden, state = np.zeros((HIDDEN, width), np.float32), np.ascontiguousarray(self.state.T)
        for start in range(0, length, window):
            stop = min(length, start + window)
            states = np.empty((stop - start, HIDDEN, width), np.float32)
            for t, given in enumerate(self._given(lanes.previous[start:stop])):
                hidden = self._advance(hidden * ~lanes.begins[start + t], given, state)[0]
                states[t] = hidden
            word = lanes.word[start:stop].ravel()
            there = np.flatnonzero(word >= 0)
            there = there[np.argsort(word[there])]
            word = word[there]
            states = _with_one(states.transpose(0, 2, 1).reshape(-1, HIDDEN).take(there, axis=0))
            logs = _log_shares(states, self.classes, self._kinds(word))
            at, cut, _ = self._choices(word)
            against = (states.take(at, axis=0) * self.words.take(cut, axis=0)) @ np.ones(
                HIDDEN + 1, np.float32)
            np.negative(against, out=against, where=word[at] >= cut)
            logs -= np.bincount(at, np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against))),
                                len(word))
            found[start:stop].ravel()[there] = logs
        return found

    def train(self, lanes: Lanes, seen: dict[str, np.ndarray], rate: float = 0.05,
              window: int = WINDOW) -> None:
        """One pass of truncated backpropagation: the state runs through all of the
        texts, and slopes reach back to the start of each window. ``seen`` sums
        squared slopes between calls."""
        length, width = lanes.word.shape
        hidden = np.zeros((HIDDEN, width), np.float32)
        for start in range(0, length, window):
            stop = min(length, start + window)
            goes_on = (~lanes.begins[start:stop]).astype(np.float32)
            trace = np.empty((6, stop - start, HIDDEN, width), np.float32)
            state = np.ascontiguousarray(self.state.T)
            for t, given in enumerate(self._given(lanes.previous[start:stop])):
                before = hidden * goes_on[t]
                hidden, *gates = self._advance(before, given, state)
                for kept, part in zip(trace, (before, hidden, *gates)):
                    kept[t] = part
            self._learn(lanes.word[start:stop].ravel(), lanes.previous[start:stop].ravel(),
                        goes_on, trace, seen, rate)

    def _learn(self, word: np.ndarray, previous: np.ndarray, goes_on: np.ndarray,
               trace: np.ndarray, seen: dict, rate: float) -> None:
        before, after, keep, reset, fresh, own = trace
        length, _, width = after.shape
        there = np.flatnonzero(word >= 0)
        there = there[np.argsort(word[there])]
        word = word[there]
        states = _with_one(after.transpose(0, 2, 1).reshape(-1, HIDDEN).take(there, axis=0))
        step = lambda *slope: self._step(seen, rate, *slope)
        slope, pull = _slopes(states, self.classes, self._kinds(word), len(word))
        step("classes", slice(None), slope)
        self._learn_choices(word, states, pull, step)
        pulls = np.zeros((len(previous), HIDDEN), np.float32)
        pulls[there] = pull[:, :HIDDEN]
        pulls = np.ascontiguousarray(pulls.reshape(length, width, HIDDEN).transpose(0, 2, 1))
        # What a slope of the new state is multiplied by on its way to each gate.
        new = (1 - keep) * (1 - fresh ** 2)
        gates = np.stack([(before - fresh) * keep * (1 - keep),
                          new * own * reset * (1 - reset), new * reset], axis=1)
        back = np.zeros_like(pulls[0])
        for t in reversed(range(length)):
            back += pulls[t]
            pulls[t] = back
            gates[t] *= back
            back *= keep[t]
            back += self.state @ gates[t].reshape(3 * HIDDEN, width)
            back *= goes_on[t]
        by_word = lambda values: values.reshape(length, -1, width).transpose(0, 2, 1).reshape(
            len(previous), -1)
        state = by_word(before).T @ by_word(gates)
        gates[:, 2] = pulls * new
        order = np.argsort(previous)
        step("state", slice(None), state)
        step("gates", *_sums(previous[order], by_word(gates).take(order, axis=0)))

    def _learn_choices(self, word: np.ndarray, states: np.ndarray, pull: np.ndarray,
                       step: Callable[..., None]) -> None:
        """Learn the choices within classes, and add the slopes of the states to ``pull``."""
        at, cut, starts = self._choices(word)
        if not len(at):
            return
        met, weights = states.take(at, axis=0), self.words.take(cut, axis=0)
        off = np.tanh((met * weights) @ np.full(HIDDEN + 1, 0.5, np.float32))
        off = ((off + 1) * np.float32(0.5) - (word[at] >= cut)) * np.float32(1 / len(word))
        weights *= off[:, None]
        for a, b in zip(starts, starts[1:]):
            pull[at[a:b]] += weights[a:b]
        met *= off[:, None]
        step("words", *_sums(cut, met))

    def _step(self, seen: dict, rate: float, name: str, rows: slice | np.ndarray,
              slope: np.ndarray) -> None:
        """Move some rows of a weight against their slope; the others have none."""
        weights = getattr(self, name)
        if name not in seen:
            seen[name] = np.full(weights.shape, 1e-7, np.float32)
        # Taking rows is much quicker than indexing with their numbers.
        at = lambda table: table if isinstance(rows, slice) else table.take(rows, axis=0)
        total = slope * slope
        total += at(seen[name])
        seen[name][rows] = total
        slope /= np.sqrt(total, out=total)
        slope *= np.float32(rate)
        weights[rows] = at(weights) - slope

    def flat(self) -> np.ndarray:
        """All weights in one row, for averaging."""
        return np.concatenate([getattr(self, field.name).ravel() for field in fields(self)
                               if field.name not in ("bounds", "cuts")])

    def with_weights(self, flat: np.ndarray) -> GatedModel:
        parts, at = [], 0
        for field in fields(self)[:-2]:
            old = getattr(self, field.name)
            parts.append(flat[at:at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size
        return GatedModel(*parts, self.bounds, self.cuts)
