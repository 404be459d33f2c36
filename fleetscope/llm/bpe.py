"""Byte-pair encoding and decoding of whole texts.

Each word is merged with a priority queue of merge ranks over a doubly linked
list of its symbols; queue entries whose symbols have changed since are
skipped. Decoding concatenates the vocabulary's byte strings. The vocabulary
comes from a ``tokenizer.json`` file with a byte-level BPE model.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of byte-level models: contractions, letters, digits and other signs, each with one space before it, and white space.
WORDS = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_BLANKS = regex.compile(r"\s\s")
#: Encoded words that a worker remembers; when full, it starts afresh.
REMEMBERED = 400_000


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


def merge(symbols: list[int], ranks: dict[tuple[int, int], int], joined: list[int]) -> list[int]:
    """Apply merges in the order of their rank (leftmost first among equals).

    ``ranks`` maps two neighbouring symbols to a merge, ``joined`` a merge to
    its result. ``symbols`` is changed.
    """
    end, rank_of, push, pop = len(symbols), ranks.get, heapq.heappush, heapq.heappop
    bits = end.bit_length()  # of a queue entry, for the symbol's place in the word
    places = (1 << bits) - 1
    current = [rank_of(pair, -1) for pair in zip(symbols, symbols[1:])]
    queue = [(rank << bits) + i for i, rank in enumerate(current) if rank >= 0]
    if not queue:
        return symbols
    heapq.heapify(queue)
    after, before = list(range(1, end + 1)), list(range(-1, end - 1))
    current.append(-1)
    while queue:
        entry = pop(queue)
        rank, i = entry >> bits, entry & places
        if current[i] != rank:
            continue  # stale: one of the two symbols was merged meanwhile
        gone = after[i]
        after[i] = right = after[gone]
        symbols[i] = symbol = joined[rank]
        symbols[gone] = current[gone] = current[i] = -1
        if right < end:
            before[right] = i
            current[i] = rank = rank_of((symbol, symbols[right]), -1)
            if rank >= 0:
                push(queue, (rank << bits) + i)
        left = before[i]
        if left >= 0:
            current[left] = rank = rank_of((symbols[left], symbol), -1)
            if rank >= 0:
                push(queue, (rank << bits) + left)
    return [s for s in symbols if s >= 0]


class Codec(dict):
    """Byte-level BPE of one vocabulary.

    As a dict it remembers the ids of a space with what stands between it and
    the next one, so that most of a text is encoded by lookups.
    """

    def __init__(self, model: str):
        told = json.loads(model)
        step, kind = told["pre_tokenizer"], told["model"]
        if (told["normalizer"], step["type"], step["add_prefix_space"], kind["type"]) != (None, "ByteLevel", False, "BPE"):
            raise ValueError("a byte-level BPE model without normalizer and prefix space is needed")
        ids = kind["vocab"]
        letters = byte_letters()
        to_byte = {c: b for b, c in enumerate(letters)}
        self.first = [ids[c] for c in letters]
        merges = [m if isinstance(m, list) else m.split(" ") for m in kind["merges"]]
        self.ranks = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(merges)}
        self.joined = [ids[a + b] for a, b in merges]
        self.special = {t["content"]: t["id"] for t in told["added_tokens"]}
        self.bytes = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.bytes[i] = bytes(to_byte[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.words = regex.compile(WORDS)
        self.known: dict[str, list[int]] = {}
        by_length = sorted(self.special, key=len, reverse=True)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, by_length)) + ")") if by_length else None

    def __missing__(self, piece: str) -> list[int]:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self._word(" " + piece) if piece.isalpha() else self._merged(" " + piece)
        if len(piece) <= 64:
            self[piece] = found
        return found

    def _word(self, word: str) -> list[int]:
        return merge([self.first[b] for b in word.encode()], self.ranks, self.joined)

    def _merged(self, text: str) -> list[int]:
        """Ids of any text, cut into words first."""
        ids = []
        for word in self.words.findall(text):
            if word[0] == " " and word[1:].isalpha():
                ids += self[word[1:]]
            elif (known := self.known.get(word)) is not None:
                ids += known
            else:
                if len(self.known) >= REMEMBERED:
                    self.known.clear()
                known = self._word(word)
                if len(word) <= 64:
                    self.known[word] = known
                ids += known
        return ids

    def _plain(self, text: str) -> np.ndarray:
        """Ids of a text without special tokens."""
        if _BLANKS.search(text):  # a run of white space is split otherwise than single spaces
            return np.array(self._merged(text), dtype=np.int32)
        first, *rest = text.split(" ")
        return np.fromiter(chain(self._merged(first), chain.from_iterable(map(self.__getitem__, rest))), dtype=np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Ids of one text; the strings of special tokens become their ids."""
        parts = self.cut.split(text) if self.cut and self.cut.search(text) else [text]
        ids = [np.array([self.special[part]], dtype=np.int32) if k % 2 else self._plain(part)
               for k, part in enumerate(parts)]
        return ids[0] if len(ids) == 1 else np.concatenate(ids)

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


_codecs: dict[int, Codec] = {}


def _codec(model: str) -> Codec:
    """One codec per worker process and model."""
    if hash(model) not in _codecs:
        _codecs[hash(model)] = Codec(model)
    return _codecs[hash(model)]


def _lists(found: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*found, np.zeros(0, np.int32)])))


def encoder(model: str) -> Callable[[Column], Column]:
    """Column function from a text (null: empty) to its ids. ``model`` is the
    content of the tokenizer file, which the driver reads."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        return _lists([codec.encode(t.as_py() or "") for t in texts])
    return encode


def decoder(model: str) -> Callable[[Column], Column]:
    """Column function from ids (null: none) to their text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = _codec(model)
        return pa.array([codec.decode(i.as_py() or ()) for i in ids], pa.string())
    return decode


def round_trip(model: str) -> Callable[[Column], Column]:
    """Column function from a text to ``ids`` and the ``text`` decoded from them, in one pass."""
    @F.arrow_udf("ids array<int>, text string")
    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(model)
        ids = [codec.encode(t.as_py() or "") for t in texts]
        decoded = pa.array((codec.decode(i.tolist()) for i in ids), pa.string())
        return pa.StructArray.from_arrays([_lists(ids), decoded], names=["ids", "text"])
    return both


def read_model(path: str) -> str:
    """The tokenizer file's content."""
    with open(path, encoding="utf-8") as file:
        return file.read()
