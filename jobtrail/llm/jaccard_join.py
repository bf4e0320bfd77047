"""Similarity join on word n-grams with a token-group matrix.

Similar documents are partitioned into groups, and a matrix notes which tokens
(hashed n-grams) occur in each group's union.  A query's row sums bound its
overlap with every member of a group at once, so only groups whose bound
reaches the threshold are opened and compared member by member.

On a cluster the join runs in four steps:

1. Equal sets are collapsed; one document stands for all its copies.
2. Sets that agree on a pair of min-hashes meet under that key.  Leaders among
   them link all sets that a sketch shows to be near, which gives clusters:
   linked documents lie in the same one.
3. Each cluster is joined exactly with its token-group matrix.
4. Connected components of links and copies name the result.

There are as many keys of two min-hashes as it takes to miss a pair at the
wanted similarity with a probability of about 1e-9: sixteen at 0.85.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.groups import by_key, edges
from jobtrail.llm.words import UNBLANK_LOWER, Words, annotate, mixed, windows
from jobtrail.operators.graph import connected_components
from jobtrail.storage import stored

SHINGLE = 4
PERCENT = 85
MISSED = 2e-9
"""Probability at most that a pair at the wanted similarity shares no key."""
SKETCH = 64
FOLLOW = 0.7
"""A set at least so alike to a leader follows it; :func:`near_limit` says from
where on a set is linked to it."""
GROUP = 64
CLUSTER_TOKENS = 300_000
"""Tokens of a cluster's sets that are joined at once, about; a larger cluster
is cut into parts, and every two parts meet in a task of their own."""

_OWNER_BITS = 16


def key_count(percent: int) -> int:
    """How many keys of two min-hashes miss hardly any pair."""
    both = (percent / 100) ** 2
    return math.ceil(math.log(MISSED) / math.log1p(-both)) if both < 1 else 1


def near_limit(percent: int) -> float:
    """If x follows a leader and y is ``percent`` alike to x, then by the
    triangle inequality of the Jaccard distance y is so alike to the leader."""
    return FOLLOW + percent / 100 - 1


def _seeds(n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(9)).integers(1, 1 << 63, (n, 2), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as 48-bit hashes in a row, and where each
    text's begin; a text of fewer words is one shingle."""
    words = Words(texts, UNBLANK_LOWER)
    tokens, whole = words.windows(size)
    for short in range(1, size):
        at = words.first[:-1][words.counts == short]
        tokens[at], whole[at] = windows(words.hashes, words.first, short)[0][at], True
    cells = np.sort(words.owners()[whole].astype(np.uint64) << np.uint64(64 - _OWNER_BITS) | tokens[whole] >> np.uint64(_OWNER_BITS))
    cells = cells[np.concatenate([[True], cells[1:] != cells[:-1]])] if len(cells) else cells
    owners = (cells >> np.uint64(64 - _OWNER_BITS)).astype(np.int64)
    return cells & np.uint64((1 << 64 - _OWNER_BITS) - 1), np.searchsorted(owners, np.arange(len(texts) + 1))


def _binary(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * (rows.shape[1] * rows.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _prints(texts: pa.Array, size: int, n_keys: int) -> list[pa.Array]:
    """The size of each text's set, two hashes of the whole set, a sketch of
    one byte for each min-hash, and the keys."""
    tokens, first = shingle_sets(texts, size)
    counts = np.diff(first)
    some, n, seeds = np.flatnonzero(counts), len(texts), _seeds(max(SKETCH, 2 * n_keys))
    least, both = np.zeros((len(seeds), n), np.uint64), np.zeros((2, n), np.uint64)
    if len(some):
        for k, (flip, odd) in enumerate(seeds):
            least[k, some] = np.minimum.reduceat((tokens ^ flip >> np.uint64(16)) * odd, first[some])
        for k in range(2):
            both[k, some] = np.add.reduceat(mixed(tokens + seeds[k, 0]), first[some])
    least = mixed(least)
    keys = mixed(least[: 2 * n_keys : 2] * np.uint64(3) + least[1 : 2 * n_keys : 2] + np.arange(n_keys, dtype=np.uint64)[:, None]).T
    listed = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * n_keys), pa.array(keys.ravel().view(np.int64)))
    return [pa.array(counts), pa.array(both[0].view(np.int64)), pa.array(both[1].view(np.int64)), _binary(least[:SKETCH].T.astype(np.uint8)), listed]


def _near_pairs(table: pa.Table, limit: float) -> Iterator[pa.RecordBatch]:
    """For each key, links that connect all sets which some leader is near."""
    table = table.combine_chunks()
    keys, ids = (table.column(k).to_numpy() for k in (0, 1))
    cuts = edges(keys)
    sizes = np.diff(cuts)
    if (sizes < 2).all():
        return
    sketches = np.frombuffer(b"".join(table.column(2).to_pylist()), np.uint8).reshape(-1, SKETCH)
    twos = cuts[:-1][sizes == 2]
    near = twos[(sketches[twos] == sketches[twos + 1]).mean(axis=1) >= limit]
    left, right = [ids[near]], [ids[near + 1]]
    for start, size in zip(cuts[:-1][sizes > 2], sizes[sizes > 2]):
        order = np.argsort(ids[start : start + size])
        own, names = sketches[start : start + size][order], ids[start : start + size][order]
        free, group = np.ones(size, bool), np.arange(size)
        while free.any():
            leader = int(free.argmax())
            alike = (own == own[leader]).mean(axis=1)
            free &= alike < FOLLOW
            free[leader] = False
            met = np.unique(group[alike >= limit])
            if len(met) > 1:
                group[np.isin(group, met)] = met[0]
        linked = group != np.arange(size)
        left.append(names[group[linked]])  # a tree for each group, not all its pairs
        right.append(names[linked])
    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (left, right)], ["src", "dst"])


class Joined:
    """Sets that were joined so far, in groups of up to 64 with a token-group
    matrix.  A cell has a bit for each member with the token, so a cell that
    isn't 0 means that the token is in the group's union."""

    def __init__(self, tokens: int, sets: int, percent: int):
        self.percent = percent
        self.matrix = np.zeros((tokens, 4), np.uint64)
        self.members: list[list[int]] = []
        self.sizes = np.zeros(sets, np.int64)
        self.root = np.arange(sets)

    def add(self, me: int, tokens: np.ndarray, size: int) -> None:
        """Compare a set with all earlier ones that aren't yet connected with
        it, then put it into the group that it overlaps most.  ``tokens`` may
        leave out those that no other set has; ``size`` counts them too."""
        cells = self.matrix[tokens]
        bounds = (cells != 0).sum(axis=0)[: len(self.members)]
        self.sizes[me] = size
        for g in np.flatnonzero(100 * bounds >= self.percent * size)[::-1]:
            members = np.array(self.members[g])
            if (self.root[members] == self.root[me]).all():
                continue
            bits = np.unpackbits(np.ascontiguousarray(cells[:, g]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            common = bits[:, : len(members)].sum(axis=0, dtype=np.int64)
            linked = members[100 * common >= self.percent * (self.sizes[members] + size - common)]
            if len(linked):
                met = np.unique(self.root[np.append(linked, me)])
                self.root[np.isin(self.root, met)] = met[0]
        room = np.array([len(x) < GROUP for x in self.members], bool)
        best = int((bounds * room).argmax()) if room.any() else -1
        if best < 0 or 2 * bounds[best] * room[best] < size:
            best = len(self.members)
            self.members.append([])
            if best == self.matrix.shape[1]:
                self.matrix = np.concatenate([self.matrix, np.zeros_like(self.matrix)], axis=1)
        self.matrix[tokens, best] |= np.uint64(1 << len(self.members[best]))
        self.members[best].append(me)


def link_similar(sets: list[np.ndarray], percent: int = PERCENT) -> list[int]:
    """For each set the first one that it is connected with by links between
    sets whose intersection is at least ``percent`` of their union."""
    names, tokens, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[tokens]
    joined, at = Joined(int((times > 1).sum()), len(sets), percent), 0
    for i, one in enumerate(sets):
        shared = number[at : at + len(one)]
        joined.add(i, shared[shared >= 0], len(one))
        at += len(one)
    return joined.root.tolist()


def similar_documents(docs: DataFrame, *, key: str = "doc_id", text: str = "text", size: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """Connected components of documents with similar sets of word n-grams.

    Returns ``key``, ``n_shingles`` and ``component_id``, the smallest key that
    the document is linked with, itself included.  A null text, an empty one
    and one without words have an empty set and are linked with nothing.  Rows
    must have distinct keys.
    """
    n_keys, limit = key_count(percent), near_limit(percent)
    prints = stored(annotate(docs, [key], text, "n_shingles bigint, a bigint, b bigint, sketch binary, keys array<bigint>", lambda t: _prints(t, size, n_keys)), "shingle_prints").withColumnRenamed(key, "id")
    filled = prints.where("n_shingles > 0")
    copies = filled.groupBy("a", "b").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))
    sole = filled.join(copies.select("id"), "id", "left_semi")
    near = by_key(sole.select(F.explode("keys").alias("key"), "id", "sketch"), "key", "src bigint, dst bigint", lambda t: _near_pairs(t, limit))
    near = stored(near.distinct(), "near_sets")
    nodes = near.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    clusters = connected_components(nodes, near)
    links = _exact_links(docs, clusters.join(sole.select(F.col("id").alias("node"), "n_shingles"), "node"), key, text, size, percent)
    equal = filled.join(copies.where("copies > 1").withColumnRenamed("id", "dst"), ["a", "b"]).select(F.col("id").alias("src"), "dst").where("src != dst")
    links = stored(links.unionByName(equal), "similar_links")
    found = connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)
    return prints.join(found.withColumnRenamed("node", "id"), "id", "left").select(F.col("id").alias(key), "n_shingles", F.coalesce("label", "id").alias("component_id"))


def _exact_links(docs: DataFrame, clusters: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    parts = clusters.groupBy("label").agg(F.ceil(F.sum("n_shingles") / CLUSTER_TOKENS).cast("int").alias("parts"))
    placed = clusters.join(parts, "label").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    meeting = placed.withColumn("other", other).select("node", F.xxhash64("label", F.least("part", "other"), F.greatest("part", "other")).alias("meeting"))
    texts = docs.select(F.col(key).alias("node"), F.col(text).alias("text")).join(meeting.groupBy("node").agg(F.collect_set("meeting").alias("meetings")), "node")

    def pack(batch: pa.Array) -> list[pa.Array]:
        tokens, first = shingle_sets(batch, size)
        return [pa.array([tokens[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary())]

    def join(table: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, ids = (table.column(k).to_numpy() for k in (0, 1))
        sets, cuts = table.column(2).to_pylist(), edges(keys)
        src, dst = [], []
        for a, b in zip(cuts[:-1], cuts[1:]):
            roots = link_similar([np.frombuffer(x, np.uint64) for x in sets[a:b]], percent)
            linked = [i for i, root in enumerate(roots) if root != i]
            src += [ids[a + i] for i in linked]
            dst += [ids[a + roots[i]] for i in linked]
        yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    packed = annotate(texts, ["node", "meetings"], "text", "tokens binary", pack).select(F.explode("meetings").alias("meeting"), "node", "tokens")
    return by_key(packed, "meeting", "src bigint, dst bigint", join)
