"""Removal of passages that an earlier document already has.

Passages are matched by suffix automata.  One automaton over a whole corpus
would fit no machine, so the reference text is cut into shards that need no
other shard: every window of words is filed under its anchor, the least hash
among its five-word runs, and equal windows have equal anchors.  Neighbouring
windows with one anchor form a stretch.

1. Each block of documents sends its stretches' anchors and hashes to the
   anchors' shards, equal stretches once.  A block writes to a shard only if it has
   something for it, so there are never more rows than stretches.
2. A shard tells which stretches are whole copies of an earlier document's and
   which share their anchor with different ones.
3. The latter are sent with their words.  The shard builds suffix automata over
   them and streams the same stretches along, which gives for each window the
   first document that has it.
4. Each block removes the words covered by windows that came earlier.

The automata stay in their shards' tasks instead of being broadcast, because
they grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.llm.groups import edges
from jobtrail.llm.words import UNBLANK, Words, _powers, covered, free_name, mixed, pieces, windows

WINDOW = 13
ANCHOR = 5
STRETCH = 32
"""Windows in a stretch at most."""
AUTOMATON_WORDS = 60_000
"""Words that one automaton holds, about; it bounds a task's memory."""
BLOCK_BYTES = 128 << 20
"""Text that one task takes at most on average, however large the corpus is."""


class Automaton:
    """A suffix automaton over several word sequences.  Each state knows the
    first document that has its sequences."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [1 << 63]

    def _state(self, length: int, follow: dict[int, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.first.append(1 << 63)
        return len(self.length) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """The state for ``state``'s longest sequence followed by ``word``,
        parted from the longer ones in ``target`` if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        self.link[target] = copy
        return copy

    def add(self, words: list[int], document: int) -> None:
        """Add a sequence that ``document`` has."""
        last = 0
        for word in words:
            if word in self.next[last]:
                last = self._split(last, word, self.next[last][word])
            else:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    self.link[new] = self._split(state, word, self.next[state][word])
                last = new
            if document < self.first[last]:
                self.first[last] = document

    def finish(self) -> None:
        """Let each state know the documents of all sequences that end in its."""
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            link = self.link[state]
            self.first[link] = min(self.first[link], self.first[state])

    def earliest(self, words: list[int], size: int) -> list[int]:
        """For every window of ``size`` words the first document that has it."""
        out, state, matched = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while state and self.length[self.link[state]] >= size:
                state = self.link[state]
            matched = min(matched, self.length[state])
            if i + 1 >= size:
                out.append(self.first[state] if matched >= size else 1 << 63)
        return out


class Block:
    """The stretches of a block of documents, in order of document and place.

    ``starts`` counts words from the block's first; ``same`` numbers equal
    stretches alike, and ``heads`` has the first of each number."""

    def __init__(self, ids: np.ndarray, texts: pa.ChunkedArray, size: int):
        self.size, parts, at, self.hashes = size, [], 0, []
        batch = pa.RecordBatch.from_arrays([pa.array(ids), texts.combine_chunks()], ["id", "text"])
        for piece in pieces(batch, 1):
            words = Words(piece.column(1), UNBLANK)
            starts, counts, anchors, contents = stretches(words, size)
            owners = piece.column(0).to_numpy()[np.searchsorted(words.first, starts, "right") - 1]
            parts.append((starts + at, counts, anchors, contents, owners))
            self.hashes.append(words.hashes)
            at += len(words.hashes)
        empty = [np.zeros(0, x) for x in (np.int64, np.int64, np.uint64, np.uint64, np.int64)]
        self.starts, self.counts, self.anchors, self.contents, self.owners = map(np.concatenate, zip(empty, *parts))
        _, self.heads, self.same = np.unique(mixed(self.anchors) + self.contents, return_index=True, return_inverse=True)


def stretches(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """First window, number of windows, anchor and hash of each stretch."""
    _, whole = words.windows(size)
    least, _ = words.windows(ANCHOR)
    reach, span = size - ANCHOR + 1, 1
    while span < reach:  # the least of span runs, then of up to twice as many
        step = min(span, reach - span)
        least[: len(least) - step] = np.minimum(least[: len(least) - step], least[step:])
        span += step
    at = np.flatnonzero(whole)
    if not len(at):
        return (at, at, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    new = np.ones(len(at), bool)
    new[1:] = (least[at[1:]] != least[at[:-1]]) | (at[1:] != at[:-1] + 1)
    first = np.flatnonzero(new)
    run = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    first = np.flatnonzero(run % STRETCH == 0)
    counts = np.diff(np.append(first, len(at)))
    starts = at[first]
    up, down = _powers(len(words.hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.hashes * up[: len(words.hashes)], dtype=np.uint64)])
    contents = (total[starts + counts + size - 1] - total[starts]) * down[starts]
    return starts, counts, least[starts], mixed(contents + counts.astype(np.uint64))


def _status(table: pa.Table) -> pa.Table:
    """What becomes of each stretch sent to a shard: 1 if an earlier document
    has the same, 2 if others with its anchor differ from it, else 0."""
    sizes = pc.list_value_length(table["anchors"]).to_numpy()
    anchors, contents, owners = (pc.list_flatten(table[c]).to_numpy() for c in ("anchors", "contents", "owners"))
    order = np.lexsort((owners, contents, anchors))
    anchors, contents = anchors[order], contents[order]
    fresh = np.ones(len(order), bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])
    cuts = edges(anchors)
    variants = np.add.reduceat(fresh, cuts[:-1], dtype=np.int64) if len(order) else cuts[:0]
    status = np.empty(len(order), np.uint8)
    status[order] = np.where(fresh, np.where(np.repeat(variants, np.diff(cuts)) > 1, 2, 0), 1)
    ends = np.cumsum(sizes)
    return pa.table({"block": table["block"], "shard": table["shard"], "status": pa.array([status[b - n : b].tobytes() for n, b in zip(sizes, ends)], pa.binary())})


def _match(table: pa.Table, size: int) -> pa.Table:
    """The windows of each block that an earlier document has."""
    out = {"block": table["block"].to_pylist(), "windows": [list(x) for x in table["known"].to_pylist()]}
    counts, owners, starts, anchors, words = (pc.list_flatten(table[c]).to_numpy() for c in ("counts", "owners", "starts", "anchors", "words"))
    rows = np.repeat(np.arange(len(table)), pc.list_value_length(table["counts"]).to_numpy())
    last = np.cumsum(counts + size - 1)
    order = np.argsort(anchors, kind="stable")
    sequence = lambda i: words[last[i] - counts[i] - size + 1 : last[i]].tolist()
    for reference, queries in _shards(anchors[order], (counts + size - 1)[order]):
        automaton = Automaton()
        for i in order[reference]:
            automaton.add(sequence(i), int(owners[i]))
        automaton.finish()
        for i in order[queries]:
            found = automaton.earliest(sequence(i), size)
            out["windows"][rows[i]] += [int(starts[i]) + k for k, owner in enumerate(found) if owner < owners[i]]
    return pa.table({"block": pa.array(out["block"], pa.int32()), "windows": pa.array(out["windows"], pa.list_(pa.int32()))})


def _shards(anchors: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[slice, slice]]:
    """Which sequences go into an automaton and which are matched with it.
    An anchor with more words than one automaton holds gets several, and all
    its sequences are matched with each."""
    cuts = edges(anchors)
    total = np.concatenate([[0], np.cumsum(sizes)])
    a = 0
    while a < len(cuts) - 1:
        b = max(a + 1, int(np.searchsorted(total[cuts], total[cuts[a]] + AUTOMATON_WORDS, "right")) - 1)
        low, high = int(cuts[a]), int(cuts[b])
        start = low
        while start < high:
            stop = min(high, max(start + 1, int(np.searchsorted(total, total[start] + AUTOMATON_WORDS, "right")) - 1))
            yield slice(start, stop), slice(low, high)
            start = stop
        a = b


def remove_repeats(docs: DataFrame, *, keep: list[str], key: str = "doc_id", text: str = "text", size: int = WINDOW) -> DataFrame:
    """Remove every word in a window of ``size`` words that a document with a
    smaller ``key`` also has.

    Returns the columns ``keep`` of every document and a struct ``deduped``
    with ``n_words``, ``n_removed`` and ``text``, in which each removed word
    went together with the white space after it.  Windows are judged on the
    texts as given, not on what is left.  Words are runs without ASCII white
    space.  A null text stays null and has no words; documents without a key
    come last; rows with the same key don't remove each other's words.
    """
    total = docs.agg(F.sum(F.octet_length(F.col(text).cast("string")))).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BLOCK_BYTES))
    name = free_name(keep, "deduped")
    inner = ["block", "id", "scanned", *(f"kept{i}" for i in range(len(keep)))]
    values = [F.pmod(F.xxhash64(key), F.lit(shards)).cast("int"), F.coalesce(F.col(key).cast("bigint"), F.lit((1 << 63) - 1)), F.col(text), *map(F.col, keep)]
    blocks = docs.select(*(v.alias(c) for v, c in zip(values, inner))).repartition(shards, "block")
    arrays = {c: pa.list_(pa.int64()) for c in ("anchors", "contents", "owners", "words")} | {c: pa.list_(pa.int32()) for c in ("starts", "counts", "known")}

    def load(table: pa.Table) -> tuple[pa.Table, Block]:
        table = table.sort_by([("id", "ascending"), ("scanned", "ascending")])
        return table, Block(table["id"].to_numpy(), table["scanned"], size)

    def lists(columns: dict[str, list[np.ndarray]]) -> dict[str, pa.Array]:
        return {c: pa.array([x.view(np.int64) if x.dtype == np.uint64 else x for x in v], arrays[c]) for c, v in columns.items()}

    def send(table: pa.Table) -> pa.Table:
        block_id = table["block"][0].as_py()
        _, block = load(table)
        met, parts = _by_shard(block.anchors, block.heads, shards)
        return pa.table({"shard": pa.array(met, pa.int32()), "block": pa.array([block_id] * len(met), pa.int32())} | lists({"anchors": [block.anchors[x] for x in parts], "contents": [block.contents[x] for x in parts], "owners": [block.owners[x] for x in parts]}))

    def select(table: pa.Table, verdicts: pa.Table) -> pa.Table:
        if not len(table):
            return pa.schema([("shard", pa.int32()), ("block", pa.int32()), *((c, arrays[c]) for c in ("anchors", "owners", "starts", "counts", "words", "known"))]).empty_table()
        block_id = table["block"][0].as_py()
        _, block = load(table)
        told = dict(zip(verdicts["shard"].to_pylist(), verdicts["status"].to_pylist()))
        status = np.zeros(len(block.heads), np.uint8)
        for shard, part in zip(*_by_shard(block.anchors, block.heads, shards)):
            status[block.same[part]] = np.frombuffer(told[shard], np.uint8)
        own, first = status[block.same], block.owners == block.owners[block.heads][block.same]
        copied = (own == 1) | ~first
        known = np.repeat(block.starts[copied], block.counts[copied])
        counts = block.counts[copied]
        known = known + np.arange(len(known)) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = np.concatenate([*block.hashes, np.zeros(0, np.uint64)])
        met, parts = _by_shard(block.anchors, np.flatnonzero((own == 2) & first), shards)
        if not met:  # the known windows still need a row to travel with
            met, parts = [block_id], [np.zeros(0, np.int64)]
        sizes = [block.counts[x] + size - 1 for x in parts]
        words = [hashes[np.arange(n.sum()) + np.repeat(block.starts[x] - np.cumsum(n) + n, n)] for x, n in zip(parts, sizes)]
        return pa.table({"shard": pa.array(met, pa.int32()), "block": pa.array([block_id] * len(met), pa.int32())} | lists({"anchors": [block.anchors[x] for x in parts], "owners": [block.owners[x] for x in parts], "starts": [block.starts[x].astype(np.int32) for x in parts], "counts": [block.counts[x].astype(np.int32) for x in parts], "words": words, "known": np.array_split(known.astype(np.int32), len(met))}))

    def finish(table: pa.Table, found: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("scanned", "ascending")])
        starts = np.sort(pc.list_flatten(found["windows"]).to_numpy())
        at, out = 0, []
        for batch in table.combine_chunks().to_batches():
            for piece in pieces(batch, 2):
                words = Words(piece.column(2), UNBLANK)
                low, high = np.searchsorted(starts, [at, at + len(words.hashes)])
                gone = covered(starts[low:high] - at, size, len(words.hashes))
                values = [pa.array(words.counts), pa.array(words.sums(gone)), _without(piece.column(2), words, gone)]
                out.append(pa.RecordBatch.from_arrays([*piece.columns[3:], pa.StructArray.from_arrays(values, ["n_words", "n_removed", "text"])], [*inner[3:], name]))
                at += len(words.hashes)
        return pa.Table.from_batches(out)

    sent = blocks.groupBy("block").applyInArrow(send, "shard int, block int, anchors array<bigint>, contents array<bigint>, owners array<bigint>")
    verdicts = sent.groupBy("shard").applyInArrow(_status, "block int, shard int, status binary")
    chosen = blocks.groupBy("block").cogroup(verdicts.groupBy("block")).applyInArrow(select, "shard int, block int, anchors array<bigint>, owners array<bigint>, starts array<int>, counts array<int>, words array<bigint>, known array<int>")
    found = chosen.groupBy("shard").applyInArrow(lambda table: _match(table, size), "block int, windows array<int>")
    schema = T.StructType([*(T.StructField(c, docs.schema[k].dataType) for c, k in zip(inner[3:], keep)), *T.StructType.fromDDL(f"{name} struct<n_words:bigint,n_removed:bigint,text:string>").fields])
    return blocks.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(finish, schema).toDF(*keep, name)


def _by_shard(anchors: np.ndarray, chosen: np.ndarray, shards: int) -> tuple[list[int], list[np.ndarray]]:
    """The shards that the chosen stretches' anchors belong to, and the stretches
    of each."""
    shard = (anchors[chosen] % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    cuts = edges(shard[order])
    return shard[order][cuts[:-1]].tolist(), [chosen[order[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]


def _without(texts: pa.Array, words: Words, gone: np.ndarray) -> pa.Array:
    """The texts without some words and the white space after each."""
    if not gone.any():
        return texts.cast(pa.string())
    stops = np.append(words.starts[1:], len(words.data))
    last = words.first[1:][words.counts > 0] - 1
    stops[last] = words.offsets[1:][words.counts > 0]
    change = np.zeros(len(words.data) + 1, np.int8)
    np.add.at(change, words.starts[gone], 1)
    np.subtract.at(change, stops[gone], 1)
    left = np.cumsum(change[:-1], dtype=np.int8) == 0
    offsets = np.concatenate([[0], np.cumsum(left)])[words.offsets].astype(np.int32)
    data = words.data[left]
    valid = pc.is_valid(texts)
    out = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    return pc.if_else(valid, out, pa.scalar(None, pa.string()))
