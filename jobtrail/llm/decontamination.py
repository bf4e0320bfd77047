"""Benchmark decontamination by suffix arrays over the training texts.

Each piece of training text is a shard with a suffix array of its words.  The
benchmark's suffixes are searched for in every shard by bisection, one word
deeper at a time, which gives each suffix's longest verbatim match and all
its locations.  The array holds the suffixes that open like some benchmark
window; no other suffix can hold a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.words import ALPHANUMERIC, Words, annotate, covered, free_name, windows
from jobtrail.storage import stored

WINDOW = 10
OPENING = 4
TEST_BYTES = 16 << 20
"""Benchmark text searched for in one pass over the documents; it is
broadcast, so a longer benchmark takes more passes."""

_FOUND = "struct<n_words:bigint,spans:array<struct<first:int,words:int>>,items:array<string>>"


class Tests:
    """The benchmark windows of some items: ``width`` words each, or the whole
    item where it is shorter."""

    def __init__(self, ids: list[str | None], texts: list[str | None], width: int):
        words = Words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.names, self.width = ids, width
        sizes = np.repeat(np.minimum(words.counts, width), words.counts)
        left = np.repeat(words.first[1:], words.counts) - np.arange(len(words.hashes))
        starts = np.flatnonzero(left >= sizes)
        self.sizes, self.owner = sizes[starts], words.owners()[starts]
        padded = np.concatenate([words.hashes, np.zeros(width, np.uint64)])
        self.suffixes = padded[starts[:, None] + np.arange(width)]
        self.openings = {}
        for size in np.unique(np.minimum(self.sizes, OPENING)).tolist():
            hashes = np.unique(windows(words.hashes, words.first, size)[0][starts[np.minimum(self.sizes, OPENING) == size]])
            seen = np.zeros(1 << 20, bool)
            seen[hashes & np.uint64(len(seen) - 1)] = True
            self.openings[size] = hashes, seen

    def candidates(self, words: Words) -> np.ndarray:
        """Words of the texts whose suffix opens like one of the windows."""
        found = np.zeros(len(words.hashes), bool)
        for size, (hashes, seen) in self.openings.items():
            opening, whole = words.windows(size)
            at = np.flatnonzero(seen[opening & np.uint64(len(seen) - 1)] & whole)
            near = np.minimum(np.searchsorted(hashes, opening[at]), len(hashes) - 1)
            found[at[hashes[near] == opening[at]]] = True
        return np.flatnonzero(found)


def _bisect(column: np.ndarray, low: np.ndarray, high: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """In each sorted stretch ``low`` to ``high``, where ``wanted`` would go."""
    low, high = low.copy(), high.copy()
    while (active := np.flatnonzero(low < high)).size:
        middle = (low[active] + high[active]) // 2
        right = column[middle] <= wanted[active] if after else column[middle] < wanted[active]
        low[active[right]] = middle[right] + 1
        high[active[~right]] = middle[~right]
    return low


def search(words: Words, tests: Tests) -> tuple[np.ndarray, np.ndarray]:
    """Every place where a whole window occurs: the first word's position and
    the window's number."""
    at = tests.candidates(words)
    if not len(at):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.repeat(words.first[1:], words.counts)[at]
    padded = np.concatenate([words.hashes, np.zeros(tests.width, np.uint64)])
    columns = [np.where(at + k < ends, padded[at + k], 0) for k in range(tests.width)]
    suffix_array = np.lexsort(columns[::-1])
    low, high = np.zeros(len(tests.sizes), np.int64), np.full(len(tests.sizes), len(at))
    longest = np.zeros(len(tests.sizes), np.int64)
    for depth, column in enumerate(columns):
        live = np.flatnonzero((longest == depth) & (depth < tests.sizes))
        if not len(live):
            break
        column, wanted = column[suffix_array], tests.suffixes[live, depth]
        first = _bisect(column, low[live], high[live], wanted, after=False)
        last = _bisect(column, first, high[live], wanted, after=True)
        hit = first < last
        low[live[hit]], high[live[hit]] = first[hit], last[hit]
        longest[live[hit]] += 1
    found = np.flatnonzero(longest == tests.sizes)
    counts = high[found] - low[found]
    within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return at[suffix_array[np.repeat(low[found], counts) + within]], np.repeat(found, counts)


def _runs(flags: np.ndarray, words: Words) -> pa.Array:
    """The runs of marked words of each text, counted from its first word."""
    if not len(flags):
        starts = stops = np.zeros(0, np.int64)
    else:
        cut = np.zeros(len(flags) + 1, bool)
        cut[words.first] = True
        starts = np.flatnonzero(flags & (cut[:-1] | ~np.concatenate([[False], flags[:-1]])))
        stops = np.flatnonzero(flags & (cut[1:] | ~np.concatenate([flags[1:], [False]]))) + 1
    text = np.searchsorted(words.first, starts, "right") - 1
    spans = pa.StructArray.from_arrays([pa.array((starts - words.first[text]).astype(np.int32)), pa.array((stops - starts).astype(np.int32))], ["first", "words"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.first).astype(np.int32)), spans)


def _blocks(items: DataFrame, key: str, text: str, limit: int) -> Iterator[tuple[list, list]]:
    """The items in blocks of at most ``limit`` bytes of text."""
    ids, texts, size = [], [], 0
    for name, value in items.select(F.col(key).cast("string"), F.col(text)).where(F.col(text).isNotNull()).toLocalIterator():
        if ids and size + len(value) > limit:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(name)
        texts.append(value)
        size += len(value)
    yield ids, texts


def find_test_passages(docs: DataFrame, items: DataFrame, *, keep: list[str], text: str = "text", item_key: str = "item_id", item_text: str = "text", width: int = WINDOW, test_bytes: int = TEST_BYTES) -> DataFrame:
    """Where benchmark items occur verbatim in the documents.

    Returns the columns ``keep`` of every document and a struct ``found`` with
    ``n_words``, ``spans`` (runs of words that lie in an occurring window) and
    ``items`` (sorted ids of the items with such a window, each once).  If
    ``keep`` has a column ``found``, the new one gets an underscore.  A text
    that is null, empty or without words has no spans.  An item without an id
    marks words but isn't listed; repeated items count once.
    """
    blocks = _blocks(items, item_key, item_text, test_bytes)
    name, carried, earlier = free_name([*keep, text], "found"), list(dict.fromkeys([*keep, text])), None
    block = next(blocks)
    while block is not None:
        following = next(blocks, None)
        tests = docs.sparkSession.sparkContext.broadcast(Tests(*block, width))
        docs = _search_pass(docs, carried if following else keep, text, name, earlier, tests)
        if following:  # one block at a time is held by the tasks
            docs = stored(docs, "searched_texts")
            tests.unpersist()
        earlier, block = name, following
    return docs


def _search_pass(docs: DataFrame, keep: list[str], text: str, name: str, earlier: str | None, tests) -> DataFrame:
    def compute(texts: pa.Array) -> list[pa.Array]:
        words, wanted = Words(texts, ALPHANUMERIC), tests.value
        at, window = search(words, wanted)
        flags = covered(at, wanted.sizes[window], len(words.hashes))
        owner = np.searchsorted(words.first, at, "right") - 1
        named: list[list[str]] = [[] for _ in range(len(words.counts))]
        for i, item in {(i, wanted.names[k]) for i, k in zip(owner.tolist(), wanted.owner[window].tolist())}:
            if item is not None:
                named[i].append(item)
        values = [pa.array(words.counts), _runs(flags, words), pa.array([sorted(x) for x in named], pa.list_(pa.string()))]
        return [pa.StructArray.from_arrays(values, ["n_words", "spans", "items"])]

    if earlier is None:
        return annotate(docs, keep, text, f"{name} {_FOUND}", compute)
    more = free_name(docs.columns, "more")
    both = annotate(docs, list(dict.fromkeys([*keep, earlier])), text, f"{more} {_FOUND}", compute)
    merged = F.struct(both[more]["n_words"].alias("n_words"), _joined(both[earlier]["spans"], both[more]["spans"]).alias("spans"), F.array_sort(F.array_union(both[earlier]["items"], both[more]["items"])).alias("items"))
    return both.withColumn(earlier, merged).select(*keep, earlier)


def _joined(left, right):
    """Two lists of spans as one list of disjoint spans in order."""
    kind = "array<struct<first:int,words:int>>"

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        end = last["first"] + last["words"]
        longer = F.struct(last["first"].alias("first"), (F.greatest(end, span["first"] + span["words"]) - last["first"]).alias("words"))
        touches = (F.size(done) > 0) & (span["first"] <= end)
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(longer))).otherwise(F.concat(done, F.array(span))).cast(kind)

    return F.aggregate(F.array_sort(F.concat(left, right)), F.array().cast(kind), add)
