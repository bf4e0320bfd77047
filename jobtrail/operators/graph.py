"""Graph operators over postings: identity components and repost chains.

Both are iterative DataFrame jobs.  Each round is a pair of equi-joins and a
map-side-combined aggregate; the loop ends when a round changes nothing
(one scalar count reaches the driver per round).  Every round's result is
checkpointed to reliable storage, so lineage stays short and a lost
executor recomputes one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.storage import cut_lineage


def star_edges(memberships: DataFrame) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member.

    ``memberships`` has (group, node).  A group of k members gives k edges,
    never k * k; the per-group minimum combines on the map side, so a hot
    group costs one row per map task in the shuffle.
    """
    leaders = memberships.groupBy("group").agg(F.min("node").alias("leader"))
    return memberships.join(leaders, "group").select(
        F.col("node").alias("src"), F.col("leader").alias("dst")).where(
        F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    In each round a node's smallest neighbouring label lowers its own label
    and the label of the node that its label names, and every label is then
    replaced by its own label.  So whole subtrees move at once, and a long
    path takes a number of rounds that grows with the logarithm of its length.
    """
    both_ways = F.explode(F.array(
        F.struct(F.col("src").alias("src"), F.col("dst").alias("dst")),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    und = cut_lineage(edges.where(F.col("src") != F.col("dst")).select(both_ways.alias("e")).select("e.src", "e.dst").distinct())
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).distinct()
    changed = True
    while changed:
        nearest = (und.join(labels.withColumnRenamed("node", "dst"), "dst")
                   .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("near")))
        lowered = labels.join(nearest, "node", "left").select(
            "node", "label", F.least("label", "near").alias("low"))
        proposals = lowered.select(F.explode(F.array(
            F.struct("node", "low", F.col("label").alias("old")),
            F.struct(F.col("label").alias("node"), "low", F.lit(None).cast(lowered.schema["label"].dataType).alias("old"))
        )).alias("p")).select("p.*")
        hooked = proposals.groupBy("node").agg(F.min("low").alias("label"), F.max("old").alias("old"))
        jumped = hooked.join(
            hooked.select(F.col("node").alias("label"), F.col("label").alias("next")), "label").select(
            "node", F.col("next").alias("label"), (F.col("next") != F.col("old")).alias("moved"))
        state = cut_lineage(jumped)
        changed = not state.where("moved").isEmpty()
        labels = state.drop("moved")
    return labels


def identity_components(jobs: DataFrame) -> DataFrame:
    """Link posting ids that share an internal job id, a URL or a content
    hash, and give each id the smallest id of its component.

    ``jobs`` has job_id, internal_job_id, absolute_url and content_hash.
    """
    ids = jobs.where(F.col("job_id").isNotNull())
    keys = F.array(
        F.concat(F.lit("i:"), F.col("internal_job_id").cast("string")),
        F.concat(F.lit("u:"), F.col("absolute_url")),
        F.concat(F.lit("h:"), F.col("content_hash")))
    memberships = ids.select(
        F.explode(F.array_compact(keys)).alias("group"), F.col("job_id").alias("node")).distinct()
    nodes = ids.select(F.col("job_id").alias("node")).distinct()
    labels = connected_components(nodes, star_edges(memberships))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("job_id"), F.col("label").alias("identity"), "component_size")


# A repost must first appear within this many days after the closed posting
# was last seen.
REPOST_MAX_DAYS = 14


def repost_links(mart: DataFrame) -> DataFrame:
    """Links A -> B: B reposts closed posting A on the same board under the
    same title (trimmed, case-insensitive), first seen 1 to 14 days after A
    was last seen.  Each B keeps its latest A (greatest last_seen, then
    job_id); each A keeps its earliest B (first_seen, then smallest job_id).

    Closed postings are first reduced to the best one per (board, title,
    last_seen day), the only one any B could prefer from that day.  Each B
    then looks back over its 14 candidate days with an equi-join on (board,
    title, day), so a busy board with a recurring title costs at most 14 rows
    per posting, never pairs of postings.
    """
    titled = mart.select(
        "job_id", "company_slug", "first_seen", "last_seen", "is_closed",
        F.lower(F.regexp_replace(F.col("title"), "^\\s+|\\s+$", "")).alias("norm_title"))
    keyed = titled.where(F.col("norm_title").isNotNull())
    best_per_day = keyed.where("is_closed").groupBy("company_slug", "norm_title", "last_seen").agg(
        F.max("job_id").alias("a"))
    looking_back = keyed.select(
        F.col("job_id").alias("b"), "company_slug", "norm_title", "first_seen",
        F.explode(F.sequence(F.date_sub("first_seen", REPOST_MAX_DAYS),
                             F.date_sub("first_seen", 1))).alias("last_seen"))
    matches = looking_back.join(best_per_day, ["company_slug", "norm_title", "last_seen"]).where(
        F.col("a") != F.col("b"))
    best_a = matches.groupBy("b").agg(
        F.max(F.struct("last_seen", "a", "first_seen")).alias("m")).select(
        "b", F.col("m.a").alias("a"), F.col("m.first_seen").alias("first_seen"))
    return best_a.groupBy("a").agg(F.min(F.struct("first_seen", "b")).alias("m")).select(
        "a", F.col("m.b").alias("b"))


def chain_positions(links: DataFrame) -> DataFrame:
    """Head and position of every posting on a chain of links a -> b.

    List ranking by pointer jumping: each node holds an ancestor and the
    distance to it, and each round replaces the ancestor by the ancestor's
    ancestor until every node points at its chain's head.
    """
    members = links.select(F.col("b").alias("node"), F.col("a").alias("anc"),
                           F.lit(1).cast("long").alias("dist"))
    heads = links.select(F.col("a").alias("node")).join(
        links.select(F.col("b").alias("node")), "node", "left_anti").distinct().select(
        "node", F.col("node").alias("anc"), F.lit(0).cast("long").alias("dist"))
    state = cut_lineage(members.unionByName(heads))
    changed = True
    while changed:
        step = state.alias("s").join(
            state.select(F.col("node").alias("anc"), F.col("anc").alias("anc2"),
                         F.col("dist").alias("dist2")), "anc", "left")
        moved = step.select(
            "node",
            F.coalesce("anc2", "anc").alias("anc"),
            (F.col("dist") + F.coalesce("dist2", F.lit(0))).alias("dist"),
            (F.col("anc2").isNotNull() & (F.col("anc2") != F.col("anc"))).alias("changed"))
        moved = cut_lineage(moved)
        changed = not moved.where("changed").isEmpty()
        state = moved.drop("changed")
    return state.select(
        F.col("node").alias("job_id"), F.col("anc").alias("chain_head"),
        (F.col("dist") + 1).alias("position"))


def repost_chains(mart: DataFrame) -> DataFrame:
    """Postings on repost chains of two or more, with head and position."""
    return chain_positions(repost_links(mart))

