"""Statistics of whole texts, many texts at a time."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from jobtrail.llm.words import UNBLANK, Words, covered, mixed, repeated, span_hashes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
"""Words, code points in words, symbol characters, lines with a word that
equal an earlier line, and words in a three-word window that occurs twice or
more in the text."""
SHARES = ("log_words", "word_length", "symbols", "dup_lines", "repeat_words", "echoes", "capitals", "digits", "stops", "line_words")

_SYMBOLS, _CAPITALS, _DIGITS, _STOPS = (np.isin(np.arange(256), list(x)) for x in (b"#*$%&|<>", range(65, 91), range(48, 58), b".!?"))
_CONTINUED = np.arange(256) & 0xC0 == 0x80
_WINDOW = 3


def counts(words: Words) -> np.ndarray:
    """A column for each of ``COUNTS``, a row for each text."""
    data = words.data
    length = words.sums(words.ends - words.starts)
    n_symbols, continued = (words.per_text(np.flatnonzero(kind[data])) for kind in (_SYMBOLS, _CONTINUED))
    return np.stack([words.counts, length - continued, n_symbols, _repeated_lines(words), _repeated_words(words)], axis=1)


def _repeated_lines(words: Words) -> np.ndarray:
    if not len(words.starts):
        return np.zeros(len(words.counts), np.int64)
    breaks = np.flatnonzero(words.data == 10)
    starts = np.union1d(words.offsets[:-1], breaks + 1)
    starts = starts[starts < len(words.data)]
    ends = np.append(starts[1:], len(words.data))
    ends = ends - (words.data[ends - 1] == 10)
    worded = np.searchsorted(words.starts, starts) < np.searchsorted(words.starts, ends)
    starts, ends = starts[worded], ends[worded]
    text = np.searchsorted(words.offsets, starts, "right") - 1
    keys = span_hashes(words.data, starts, ends, UNBLANK.values) ^ mixed(text.astype(np.uint64))
    _, first = np.unique(keys, return_index=True)
    n = len(words.counts)
    return np.bincount(text, minlength=n) - np.bincount(text[first], minlength=n)


def _repeated_words(words: Words) -> np.ndarray:
    windows, whole = words.windows(_WINDOW)
    at = np.flatnonzero(whole)
    again = at[repeated(windows[at] ^ mixed(words.owners()[at].astype(np.uint64)))]
    return words.sums(covered(again, _WINDOW, len(words.hashes)))


def shares(words: Words, found: np.ndarray) -> np.ndarray:
    """A column for each of ``SHARES``: the counts and more, made independent
    of the text's length.  A text without words has zeros."""
    n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words = found.T.astype(float)
    echo = np.zeros(len(words.hashes), bool)
    echo[1:] = words.hashes[1:] == words.hashes[:-1]
    echo[words.first[:-1][words.counts > 0]] = False  # nothing comes before a text
    capitals, digits, stops, lines = (words.per_text(np.flatnonzero(kind[words.data])) for kind in (_CAPITALS, _DIGITS, _STOPS, np.arange(256) == 10))
    per_word, per_char = np.maximum(n_words, 1), np.maximum(word_chars, 1)
    return np.stack([np.log1p(n_words), word_chars / per_word, n_symbols / per_char, n_dup_lines / (lines + 1), n_repeat_words / per_word, words.sums(echo) / per_word, capitals / per_char, digits / per_char, stops / per_word, n_words / (lines + 1)], axis=1)


def measure(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, counts and shares of some texts."""
    words = Words(texts, UNBLANK)
    found = counts(words)
    return words, found, shares(words, found)


def columns(values: np.ndarray) -> list[pa.Array]:
    """Each column of a matrix as an Arrow array."""
    return [pa.array(np.ascontiguousarray(x)) for x in values.T]
