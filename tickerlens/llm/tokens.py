"""Token ids of whole texts from a ready-made byte-level BPE tokenizer file.

The tokenizer never joins a word to the white space before the next one, so a
text is cut in front of each single blank or line end, and each distinct piece of a
group of texts is looked up or encoded once. The result equals encoding the text in
one go, several times faster.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
BLANK = "\u0120"
REMEMBERED_PIECES = 300_000
LONGEST_REMEMBERED = 64
GROUP_CHARACTERS = 1 << 25

_WIDE_SPACE = re.compile(r"\s[ \n]")
_SINGLE_SPACE = re.compile(r"(?<=\S)(?:(?= \S)|(?=\n\S))")
_STOPS = ".,!%&$#*|"
_LAST_LATIN = "\u024f"


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read on the driver and sent with the tasks.
    ``path`` defaults to the byte-level file in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
              encoding="utf-8") as file:
        return file.read()


def _pieces(texts: list[str]) -> tuple[list[int], pa.ListArray]:
    """Every text's pieces, and the order in which the texts have them. A text's first
    piece is all before its first cut; a later one that follows a blank comes without
    it, one that follows a line end begins with the line end. Runs of white space are
    never cut apart, so texts that have some take a slower way."""
    wide = [_WIDE_SPACE.search(text) is not None for text in texts]
    order = sorted(range(len(texts)), key=wide.__getitem__)
    plain = len(texts) - sum(wide)
    lined = pa.array([texts[i].replace("\n", " \n") for i in order[:plain]], pa.large_string())
    rest = [[head, *(piece.removeprefix(" ") for piece in later)]
            for head, *later in (_SINGLE_SPACE.split(texts[i]) for i in order[plain:])]
    return order, pa.concat_arrays([pc.split_pattern(lined, " "),
                                    pa.array(rest, pa.list_(pa.large_string()))])


def _without_stops(piece: str) -> str:
    """The piece up to the stops at its end, if a Latin letter stands before them:
    the two are never one token."""
    word = piece.rstrip(_STOPS)
    return word if word and word[-1] <= _LAST_LATIN and word[-1].isalpha() else piece


def _listed(values: pa.Array) -> list:
    """As ``to_pylist``, but quick for many short values."""
    return values.to_numpy(zero_copy_only=False).tolist()


class Encoder:
    """Encodes texts to bytes: each id a little-endian unsigned 32-bit integer."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_binary())
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._line_end, = self._encode(["\n"])
        self._letters = {code: spell(chr(code))[0][0] for code in range(128, ord(_LAST_LATIN) + 1)}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array("I", found.ids).tobytes() for found in
                self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_pieces(self, pieces: Iterable[str]) -> dict[str, bytes]:
        """Words of Latin letters alone are one unit to the tokenizer, so they go straight
        to its merge rules, which write the blank before a word as BLANK. The line end
        before a word is a token of its own."""
        merged, letters, line_end = self._model.tokenize, self._letters, self._line_end
        found, others = {}, []
        for piece in pieces:
            if piece.isalpha() and (piece.isascii() or max(piece) <= _LAST_LATIN):
                spelled = BLANK + (piece if piece.isascii() else piece.translate(letters))
                found[piece] = array("I", [token.id for token in merged(spelled)]).tobytes()
            elif piece[:1] == "\n" and piece[1:].isalpha() and max(piece) <= _LAST_LATIN:
                spelled = piece[1:].translate(letters)
                found[piece] = line_end + array("I", [token.id for token in merged(spelled)]).tobytes()
            else:
                others.append(piece)
        found.update(zip(others, self._encode(
            [piece if piece[:1] == "\n" else " " + piece for piece in others])))
        return found

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text; a null text counts as empty."""
        texts = [text or "" for text in texts]
        if not texts:
            return []
        order, cut = _pieces(texts)
        starts = cut.offsets.to_numpy()
        # First pieces have no blank before them, so they are encoded on their own.
        heads = self._encode(cut.values.take(pa.array(starts[:-1])).to_pylist())
        is_head = np.zeros(len(cut.values), bool)
        is_head[starts[:-1]] = True
        # Each other distinct piece is looked up once for all its occurrences.
        pieces = pc.if_else(pa.array(is_head), "", cut.values).dictionary_encode()
        ids = self._look_up(pieces.dictionary)
        new = self._encode_new(_listed(pieces.dictionary.filter(ids.is_null())))
        entries = np.arange(len(ids))
        entries[ids.is_null().to_numpy(zero_copy_only=False)] = np.arange(len(new)) + len(ids)
        places = entries[pieces.indices.to_numpy()]
        places[starts[:-1]] = np.arange(len(heads)) + len(ids) + len(new)
        found = pa.concat_arrays([ids, pa.array(new + heads, pa.large_binary())]).take(pa.array(places))
        _, ends, data = found.buffers()
        bounds = np.frombuffer(ends, np.int64)[starts].tolist()
        encoded = [b""] * len(texts)
        for text, start, end in zip(order, bounds, bounds[1:]):
            encoded[text] = data[start:end].to_pybytes() if end > start else b""
        return encoded

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """The remembered ids of each piece, null for unknown ones."""
        return self._known_ids.take(pc.index_in(pieces, value_set=self._known))

    def _encode_new(self, new: list[str]) -> list[bytes]:
        """The ids of pieces not met before. They are remembered while there is room, as
        are the words that some of them have before their stops."""
        stopped = {piece: _without_stops(piece) for piece in new if piece[-1:] in _STOPS}
        words = list(set(stopped.values()).difference(new))
        found = dict(zip(words, _listed(self._look_up(pa.array(words, pa.large_string())))))
        fresh = [word for word, ids in found.items() if ids is None]
        found.update(self._encode_pieces(
            fresh + [piece for piece in new if stopped.get(piece, piece) == piece]))
        stops = list({piece[len(word):] for piece, word in stopped.items()})
        ends = dict(zip(stops, self._encode(stops)))
        for piece, word in stopped.items():
            found[piece] = found[word] + ends[piece[len(word):]]
        if len(self._known) < REMEMBERED_PIECES:
            kept = [piece for piece in fresh + new if len(piece) <= LONGEST_REMEMBERED]
            self._known = pa.concat_arrays([self._known, pa.array(kept, pa.large_string())])
            self._known_ids = pa.concat_arrays([self._known_ids, pa.array(
                [found[piece] for piece in kept], pa.large_binary())])
        return [found[piece] for piece in new]


@functools.lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(definition)


def encoded(definition: str, texts: list[str | None], group: int = 10_000) -> Iterable[bytes]:
    """Each text's ids with the end id appended, a group of texts at a time. Long texts
    form smaller groups, so that a group's pieces stay small in memory."""
    end = np.array([END_ID], "<u4").tobytes()
    start = size = 0
    for stop, text in enumerate(texts, 1):
        size += len(text or "")
        if stop in (start + group, len(texts)) or size >= GROUP_CHARACTERS:
            for ids in encoder(definition).encode(texts[start:stop]):
                yield ids + end
            start, size = stop, 0
