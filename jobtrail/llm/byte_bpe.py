"""Byte-level BPE encoding and decoding in linear time.

Bytes are mapped to Latin-1 characters, so that an Aho-Corasick automaton over
strings finds every vocabulary token in one pass.  From the left, the longest
token is taken that may stand beside the one before; when none fits, the last
choice is taken back and the next shorter one tried.  Two tokens may stand side
by side when merging by rank would not join anything across their border.
That depends on the two alone and is remembered, and it makes the result equal
to merging pair by pair.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import chain

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from jobtrail.llm.words import annotate

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space by Unicode's property, which leaves out the separators U+001C to
# U+001F that Python counts as space.
_SPLIT = PATTERN.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
_split = regex.compile(_SPLIT).findall
_long_space = re.compile(r"\s{3}").search
REMEMBERED = 300_000
"""Words and token pairs that each worker remembers at most."""


class _Remembered(dict):
    """Results by their argument, up to a number and for short ones only."""

    def __init__(self, compute: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> tuple[int, ...]:
        found = self.compute(key)
        if len(key) < 60:
            if len(self) >= REMEMBERED:
                self.clear()
            self[key] = found
        return found


class ByteBPE:
    """An encoder for a vocabulary of byte strings with merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str) -> ByteBPE:
        """Read a rank file: a base64 token and its rank on each line."""
        with open(path, "rb") as lines:
            return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks}

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def names(self) -> dict[int, str]:
        """Each token's number as text."""
        return {rank: str(rank) for rank in self.ranks.values()}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            out.add_word(token.decode("latin-1"), rank)
        out.make_automaton()
        return out

    @cached_property
    def _pieces(self) -> _Remembered:
        return _Remembered(lambda piece: self.encode_piece(piece.encode()))

    @cached_property
    def _spaced(self) -> _Remembered:
        return _Remembered(lambda part: self._parts(" " + part))

    @cached_property
    def _pairs(self) -> dict[int, bool]:
        return {}

    @cached_property
    def _sizes(self) -> dict[int, int]:
        return {rank: len(token) for token, rank in self.ranks.items()}

    @cached_property
    def _shorter(self) -> dict[int, int]:
        """For each token the next shorter one that it starts with, or -1."""
        return {rank: next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), -1) for token, rank in self.ranks.items()}

    @cached_property
    def _edges(self) -> dict[int, tuple[list[int], list[int]] | None]:
        return {}

    def _borders(self, token: int) -> tuple[list[int], list[int]] | None:
        """The tokens that stand at the left and at the right border while a
        token is merged from its bytes, smallest first; None if its bytes
        never merge into it."""
        if token not in self._edges:
            value = self.tokens[token]
            parts = [value[i : i + 1] for i in range(len(value))]
            left, right = [self.ranks[parts[0]]], [self.ranks[parts[-1]]]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, len(self.ranks) + token), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank > token:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    left.append(rank)
                if i == len(parts) - 1:
                    right.append(rank)
            self._edges[token] = (left, right) if len(parts) == 1 else None
        return self._edges[token]

    def fits(self, left: int, right: int) -> bool:
        """Whether merging leaves the border between two tokens alone; -1 on
        the left stands for the start."""
        pair = left << 24 | right
        if pair not in self._pairs:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            before, after = self._borders(left) if left >= 0 else None, self._borders(right)
            self._pairs[pair] = after is not None and (left < 0 or self._untouched(before[1], after[0]))
        return self._pairs[pair]

    def _untouched(self, before: list[int], after: list[int]) -> bool:
        never, i, j = float("inf"), 0, 0
        while True:
            across = self.ranks.get(self.tokens[before[i]] + self.tokens[after[j]], never)
            next_before = before[i + 1] if i + 1 < len(before) else never
            next_after = after[j + 1] if j + 1 < len(after) else never
            # Of equal pairs the leftmost merges first.
            if across < next_before and across <= next_after:
                return False
            if next_before == next_after == never:
                return True
            if next_before <= next_after:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """The tokens of one match of the split pattern."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        letters, longest, pairs = piece.decode("latin-1"), self.automaton.iter_long, self._pairs
        sizes, shorter, fits, stop = self._sizes, self._shorter, self.fits, len(piece)
        chosen: list[int] = []
        places: list[int] = []
        dead: set[int] = set()
        at, before, matches = 0, -1, longest(letters)
        token = next(matches)[1]
        while True:
            first = token
            while token >= 0:
                end = at + sizes[token]
                if not (dead and end in dead):
                    known = pairs.get(before << 24 | token)
                    if known or known is None and fits(before, token):
                        break
                token = shorter[token]
            if token < 0:  # nothing leads on from here, whatever stands before
                dead.add(at)
                token, at = chosen.pop(), places.pop()
                before = chosen[-1] if chosen else -1
                continue
            chosen.append(token)
            if end == stop:
                return tuple(chosen)
            places.append(at)
            if token != first or dead:
                matches = longest(letters, end)
            at, before = end, token
            token = next(matches)[1]

    def encode(self, text: str) -> list[int]:
        """The tokens of a text, each match of the split pattern by itself.

        Matches reach over a blank only at their start or inside longer white
        space.  So without long white space the text can be cut before each
        blank, and every part be looked up whole.
        """
        if text[-1:].isspace() or _long_space(text):
            return list(chain.from_iterable(map(self._pieces.__getitem__, _split(text))))
        start, *parts = text.split(" ")
        return [*self._parts(start), *chain.from_iterable(map(self._spaced.__getitem__, parts))]

    def _parts(self, text: str) -> tuple[int, ...]:
        if text[1:].isalpha() and text[0] == " ":
            return self.encode_piece(text.encode())
        return tuple(chain.from_iterable(map(self._pieces.__getitem__, _split(text))))

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of some tokens."""
        return b"".join(map(self.tokens.__getitem__, ids))



def encode_texts(docs: DataFrame, bpe: ByteBPE, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and its ``tokens``; a null text
    is encoded like an empty one, to no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([shared.value.encode(x or "") for x in texts.to_pylist()], pa.list_(pa.int32()))]

    return annotate(docs, keep, text, "tokens array<int>", compute)


def round_trip(docs: DataFrame, bpe: ByteBPE, *, keep: list[str], text: str = "text") -> DataFrame:
    """Encode every text and decode the tokens again: the columns ``keep``,
    ``n_tokens`` and SHA-256 digests of the ids (decimal, joined by commas) and
    of the decoded bytes.  A null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(bpe)

    def digests(texts: pa.Array) -> Iterator[tuple[int, str, str]]:
        bpe = shared.value
        for value in texts:
            ids = bpe.encode(value.as_py() or "")
            yield len(ids), hashlib.sha256(",".join(map(bpe.names.__getitem__, ids)).encode()).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(x) for x in zip(*digests(texts))]

    return annotate(docs, keep, text, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", compute)
