"""A Merkle manifest: digests that prove any row of a dataset by itself.

Every row's digest is a leaf.  The leaves of a group, in order, are hashed
together in runs of ``fanout`` until one node is left, the group's root; the
groups' roots lead to the dataset's root in the same way.  A row with its proof,
the siblings on its way up, gives the root again exactly if nothing changed.

Leaves are numbered and cut into aligned blocks.  Each block hashes its own
subtree, then the blocks climb together as in a butterfly network: in each round
the ``fanout`` blocks at the same place of neighbouring subtrees swap roots, and
each hashes their parent for itself.  So every block ends with the group's root
and with its own way up, and nothing is ever sent back down.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.llm.groups import by_key, edges
from jobtrail.llm.words import free_name
from jobtrail.storage import stored

BLOCK_DEPTH = 13
"""Levels of a block's own subtree; with a fanout of two it has 8,192 leaves."""

PROOF = "array<struct<before: string, after: string>>"


def record_digest(*fields: Column) -> Column:
    """The SHA-256 of a row's fields, in lowercase hex.  A null counts as ``-``,
    any other value as its length in bytes, a colon and the value, so that text
    can't move from one field to the next unnoticed."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def numbered(frame: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Add each row's number ``at`` in its group, the group's ``size`` and
    ``start``, a number that rises from group to group.

    Rows are sorted over all tasks, so a group of any size is spread evenly.
    """
    place = "place"
    ordered = stored(frame.repartitionByRange(group, *order).sortWithinPartitions(group, *order).withColumn(place, F.monotonically_increasing_id()), "ordered_rows")
    part = F.shiftright(place, 33)
    earlier = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).select("part", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    # One row for each partition, whatever the partitions hold.
    ranked = ordered.join(F.broadcast(parts), part == F.col("part")).withColumn("rank", F.col("earlier") + F.col(place).bitwiseAND((1 << 33) - 1))
    groups = ranked.groupBy(F.col(group).alias("its_group")).agg(F.min("rank").alias("start"), F.count(F.lit(1)).alias("size"))
    return ranked.join(groups, F.col(group).eqNullSafe(F.col("its_group"))).select(*frame.columns, (F.col("rank") - F.col("start")).alias("at"), "start", "size")


def _levels(nodes: list[str], depth: int, fanout: int) -> list[list[str]]:
    """The nodes of a subtree, from its leaves up."""
    levels = [nodes]
    for _ in range(depth):
        nodes = [sha256("".join(nodes[i : i + fanout]).encode()).hexdigest() for i in range(0, len(nodes), fanout)]
        levels.append(nodes)
    return levels


def _depth(size: int, fanout: int) -> int:
    """How many levels lie above ``size`` leaves."""
    depth = 0
    while size > 1:
        size, depth = -(-size // fanout), depth + 1
    return depth


def _block_roots(leaves: DataFrame, fanout: int, depth: int) -> DataFrame:
    """One row for each block: its group's ``start``, its number ``b`` there,
    the number ``last`` of the last one, its ``node`` and an empty ``proof``."""
    width = fanout**depth

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.sort_by([("block", "ascending"), ("at", "ascending")])
        cuts = edges(table["block"].to_numpy())
        firsts = table.take(cuts[:-1]).select(["start", "at", "size"]).to_pylist()
        digests = table["leaf"].to_pylist()
        nodes = [_levels(digests[i:j], min(depth, _depth(row["size"], fanout)), fanout)[-1][0] for i, j, row in zip(cuts, cuts[1:], firsts)]
        yield pa.RecordBatch.from_pydict({"start": [r["start"] for r in firsts], "b": [r["at"] // width for r in firsts], "last": [(r["size"] - 1) // width for r in firsts], "node": nodes})

    roots = by_key(leaves.select("block", "at", "start", "size", "leaf"), "block", "start bigint, b bigint, last bigint, node string", run)
    return roots.withColumn("proof", F.array().cast(PROOF))


def _swap(blocks: DataFrame, fanout: int, span: int) -> DataFrame:
    """One round: subtrees of ``span`` blocks each become one of ``fanout``
    times as many, and every block learns the new root and its siblings.

    The last subtree may lack blocks; its last one then answers in their place.
    """
    offset, first = F.col("b") % span, F.col("b") - F.col("b") % (span * fanout)
    absent = (F.col("b") == F.col("last")) & (offset < span - 1) & (F.col("b") - offset > first)
    places = F.when(absent, F.sequence(offset, F.lit(span - 1).cast("bigint"))).otherwise(F.array(offset))
    sent = blocks.select("start", first.alias("first"), F.explode(places).alias("place"), F.struct("b", "last", "node", "proof").alias("block"))
    met = sent.groupBy("start", "first", "place").agg(F.array_sort(F.collect_list("block")).alias("met"))
    own = F.col("own")
    swapped = met.select("start", "place", "met", F.explode("met").alias("own")).where(own["b"] % span == F.col("place"))

    def nodes(which) -> Column:
        return F.array_join(F.transform(F.filter("met", which), lambda x: x["node"]), "")

    step = F.struct(nodes(lambda x: x["b"] < own["b"]).alias("before"), nodes(lambda x: x["b"] > own["b"]).alias("after"))
    whole = own["last"] < span
    return swapped.select(
        "start", own["b"].alias("b"), own["last"].alias("last"),
        F.when(whole, own["node"]).otherwise(F.sha2(nodes(lambda x: F.lit(True)), 256)).alias("node"),
        F.when(whole, own["proof"]).otherwise(F.concat(own["proof"], F.array(step))).alias("proof"))


def _climb(leaves: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Every block of numbered leaves with its group's root and its proof up to it."""
    blocks = stored(_block_roots(leaves, fanout, depth), "manifest_blocks")
    last, span = blocks.agg(F.max("last")).first()[0] or 0, 1
    while span <= last:
        blocks, span = _swap(blocks, fanout, span), span * fanout
    return blocks


def _prove(leaves: DataFrame, blocks: DataFrame, fanout: int, depth: int) -> DataFrame:
    """Each leaf's ``kept`` fields with its roots and its whole proof, made of
    the way through its own block and the block's way up (``blocks`` has
    ``start``, ``b``, ``subroot``, ``root`` and ``proof``)."""
    width = fanout**depth
    rows = leaves.select("block", "at", "size", "leaf", "kept").unionByName(
        blocks.select((F.col("start") + F.col("b") * width).alias("block"), F.lit(-1).cast("bigint").alias("at"), F.struct("subroot", "root", "proof").alias("above")), allowMissingColumns=True)

    def siblings(nodes: list[str]) -> Iterator[dict]:
        for i in range(len(nodes)):
            low = i - i % fanout
            yield {"before": "".join(nodes[low:i]), "after": "".join(nodes[i + 1 : low + fanout])}

    def run(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table = table.sort_by([("block", "ascending"), ("at", "ascending")]).combine_chunks()
        cuts = edges(table["block"].to_numpy())
        for i, j in zip(cuts, cuts[1:]):
            above, own = table["above"][i].as_py(), table.slice(i + 1, j - i - 1)
            levels = _levels(own["leaf"].to_pylist(), min(depth, _depth(own["size"][0].as_py(), fanout)), fanout)[:-1]
            steps, ways, at = [], [], np.arange(len(own))
            for nodes in levels:
                ways.append(len(steps) + at)
                steps += siblings(nodes)
                at = at // fanout
            for step in above["proof"]:
                ways.append(np.full(len(own), len(steps)))
                steps.append(step)
            pool = pa.array(steps, pa.struct([("before", pa.string()), ("after", pa.string())]))
            proofs = pool.take(pa.array(np.stack(ways, 1).ravel() if ways else np.zeros(0, np.int64)))
            ends = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(ways))
            yield pa.RecordBatch.from_arrays([
                own["kept"].combine_chunks(), own["leaf"].combine_chunks(),
                pa.array([above["subroot"]] * len(own)), pa.array([above["root"]] * len(own)),
                pa.ListArray.from_arrays(ends, proofs)], ["kept", "leaf", "subroot", "root", "proof"])

    schema = T.StructType([leaves.schema["kept"], *T.StructType.fromDDL(f"leaf string, subroot string, root string, proof {PROOF}")])
    return by_key(rows, "block", schema, run)


def _blocks_of(leaves: DataFrame, width: int) -> DataFrame:
    return leaves.withColumn("block", F.col("start") + F.col("at") - F.col("at") % width)


def build_manifest(rows: DataFrame, leaf: Column, group: str, order: str, keep: Sequence[str], fanout: int = 2, block_depth: int = BLOCK_DEPTH) -> DataFrame:
    """The columns ``keep`` of each row and a struct ``manifest`` with its
    ``leaf``, its group's ``subroot``, the dataset's ``root`` and the ``proof``:
    for each level the nodes ``before`` and ``after`` the row's own.

    Groups and the rows in them are ordered by value, nulls first; rows that are
    equal in ``order`` are ordered by their leaf.  Without rows there is no root.
    """
    width = fanout**block_depth
    named = rows.select(rows[group].alias("grp"), rows[order].alias("ord"), leaf.alias("leaf"), F.struct(F.lit(0).alias("_row"), *(rows[c] for c in keep)).alias("kept"))
    leaves = _blocks_of(numbered(named, "grp", ["ord", "leaf"]), width)
    blocks = stored(_climb(leaves, fanout, block_depth).withColumnRenamed("node", "subroot"), "manifest_blocks")

    groups = blocks.where("b = 0").select(F.lit(0).alias("grp"), "start", F.col("subroot").alias("leaf")).withColumn("kept", F.struct("start"))
    tops = _blocks_of(numbered(groups.withColumnRenamed("start", "ord"), "grp", ["ord"]), width)
    above = _climb(tops, fanout, block_depth).withColumn("subroot", F.lit("")).withColumnRenamed("node", "root")
    tops = _prove(tops, above, fanout, block_depth).select("kept.start", F.col("root"), F.col("proof").alias("higher"))

    whole = blocks.join(tops, "start").select("start", "b", "subroot", "root", F.concat("proof", "higher").alias("proof"))
    found = _prove(leaves, whole, fanout, block_depth)
    name = free_name(keep, "manifest")
    return found.select(*(F.col("kept")[c].alias(c) for c in keep), F.struct("leaf", "subroot", "root", "proof").alias(name))


def audit_copy(rows: DataFrame, fields: Sequence[str], received: Mapping[str, str], group: str, order: str, fanout: int = 2, block_depth: int = BLOCK_DEPTH) -> DataFrame:
    """Check a received copy of a dataset against the manifest of the original.

    ``fields`` are the original's columns; ``received`` names the columns that
    hold what arrived in place of some of them.  Each row gives ``order``, its
    ``leaf``, ``subroot`` and ``root``, a digest of its proof, the root that the
    received row and the original proof lead to, and whether the two roots agree.
    """
    changed = F.lit(False)
    for field, column in received.items():
        changed |= ~rows[field].eqNullSafe(rows[column])
    arrived = free_name(rows.columns, "arrived")
    both = rows.withColumn(arrived, F.when(changed, record_digest(*(rows[received.get(f, f)] for f in fields))))
    found = build_manifest(both, record_digest(*(both[f] for f in fields)), group, order, [order, arrived], fanout, block_depth)
    proof = F.col("manifest.proof")
    folded = fold_proof(F.coalesce(arrived, "manifest.leaf"), proof)
    siblings = F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")
    return found.select(order, "manifest.leaf", "manifest.subroot", "manifest.root", F.sha2(siblings, 256).alias("proof_sha256"), folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
