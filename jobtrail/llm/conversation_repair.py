"""Repair conversations whose turns were lost, repeated, cut or mislabelled.

A sound conversation has at most one opening system turn, then user and assistant
in turn, and ends with the assistant.  The cheapest edits that make it so are a
lightest derivation: from an item, the role reached after some of the turns, and
the next turn, each possible edit deduces another item.  An agenda pops items by
their cost and, if equal, by their edits' letters.  An edit never makes an item
lighter, so an item is final once popped, and the first one popped that ends a
sound conversation is the answer.

A null role or text counts as one space.  Turns are ordered by number, nulls
first, and those with one number by role and a digest of their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
"""What a turn without an end costs unless it is deleted."""

NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
"""The initials of the roles that may follow; nothing precedes the first turn."""
SOUND_ENDS = ("", "a")
ROLES = {"u": "user", "a": "assistant"}

BLANKS = " \t\n\v\f\r"
PIECE_TURNS = 256
"""Turns derived at once; longer conversations are put together from pieces."""

PLAN = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"


def _edits(turn: tuple[str, str] | None, state: str) -> Iterator[tuple[int, str, int, str]]:
    """What can follow ``state``: cost, letter, turns used and the new state."""
    for role in NEXT[state]:
        if role in ROLES:
            yield COSTS[INSERT], INSERT, 0, role
    if turn is None:
        return
    initial, fault = turn
    yield COSTS[DELETE], DELETE, 1, state
    if fault in ("blank", "duplicate"):
        return
    extra = TRUNCATED_COST if fault else 0
    for role in NEXT[state]:
        if role == initial:
            yield COSTS[KEEP] + extra, KEEP, 1, role
        elif role in ROLES:
            yield COSTS[REROLE] + extra, REROLE, 1, role


def derivations(turns: tuple[tuple[str, str], ...], start: str) -> Iterator[tuple[int, str, str]]:
    """The lightest (cost, edits) to each state after the last of some turns,
    given as (role's initial, fault), lightest first."""
    agenda, final = [(0, "", 0, start)], set()
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in final:
            continue
        final.add((at, state))
        if at == len(turns):
            yield cost, audit, state
        for more, edit, used, after in _edits(turns[at] if at < len(turns) else None, state):
            if (at + used, after) not in final:
                heappush(agenda, (cost + more, audit + edit, at + used, after))


@lru_cache(1 << 15)
def _whole(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    return next((cost, audit) for cost, audit, state in derivations(turns, "") if state in SOUND_ENDS)


def lightest_repair(turns: Iterable[tuple[str, str]]) -> tuple[int, str]:
    """The cost and letters of the cheapest edits, the least in ASCII if several
    cost the same.

    Neighbouring pieces combine like turns do: of two derivations over the same
    turns with one cost, neither's letters begin the other's, so the lighter one
    stays lighter whatever follows.
    """
    reached, piece = {"": (0, "")}, []

    def extend() -> None:
        nonlocal reached
        found: dict[str, tuple[int, str]] = {}
        for start, (cost, audit) in reached.items():
            for more, edits, state in derivations(tuple(piece), start):
                found[state] = min(found.get(state, (cost + more, audit + edits)), (cost + more, audit + edits))
        reached = found
        piece.clear()

    long = False
    for turn in turns:
        if len(piece) == PIECE_TURNS:
            extend()
            long = True
        piece.append(turn)
    if not long:
        return _whole(tuple(piece))
    extend()
    return min(reached[state] for state in SOUND_ENDS if state in reached)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: T.StructType, limit: int = 1000) -> Iterator[pa.RecordBatch]:
    """Rows in batches of at most ``limit``."""
    fields = to_arrow_schema(schema)
    while held := list(islice(rows, limit)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), fields)], schema=fields)


def _stream(frame: DataFrame, schema: T.StructType, compute) -> DataFrame:
    """Pass each partition's rows through ``compute``, one at a time."""
    return frame.mapInArrow(lambda batches: _batches(compute(_rows(batches)), schema), schema)


def _told(turns: DataFrame) -> DataFrame:
    """Turns with their role and text as told and a digest to order them by."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn's first fault, or an empty one.  Texts are read before turns are
    moved to find repeated ones, so only their digests move."""
    said = F.btrim("text", F.lit(BLANKS))
    own = F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    read = _told(turns).select("conv_id", "turn", "role", "digest", own.alias("own"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    return read.select("conv_id", "turn", "role", "digest", F.left("role", F.lit(1)).alias("initial"), F.when(earlier & (F.col("own") != "blank"), "duplicate").otherwise(F.col("own")).alias("fault"))


def plan_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each ``conv_id`` of ``turns`` (conv_id, turn, role, text): the
    turn numbers missing between its first and last, its blank, duplicate and
    truncated turns, the neighbours whose roles don't fit, and the cost and
    letters of the cheapest repair.

    Conversations that only ``conversations`` has lost all their turns; they
    count zeros.  A conversation's turns pass through one task one by one; it
    keeps a few letters for each turn, never the texts.
    """
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL(PLAN)])
    faults = _faults(turns)
    if conversations is not None:
        faults = faults.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    # Of equal turns the one that is no duplicate comes first.
    ordered = faults.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest", F.desc(F.col("fault") != "duplicate"))

    def plan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            count = dict.fromkeys(("", "blank", "duplicate", "truncated"), 0)
            first = last = before = None
            distinct = illegal = 0

            def read() -> Iterator[tuple[str, str]]:
                nonlocal first, last, before, distinct, illegal
                for _, turn, initial, fault in own:
                    if fault is None:
                        continue
                    if turn is not None and turn != last:
                        first, last, distinct = turn if first is None else first, turn, distinct + 1
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    count[fault] += 1
                    yield initial, fault

            cost, audit = lightest_repair(read())
            gaps = 0 if first is None else last - first + 1 - distinct
            yield conv_id, gaps, count["blank"], count["duplicate"], count["truncated"], illegal, cost, audit

    return _stream(ordered.select("conv_id", "turn", "initial", "fault"), schema, plan)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns: ``conv_id``, their ``place`` in the conversation, the
    ``edit`` made (K kept, R given another role, I inserted without text), and
    ``role`` and ``text``.

    A conversation's turns stay together and in order within their partition.
    """
    schema = T.StructType([turns.schema["conv_id"], *T.StructType.fromDDL("place bigint, edit string, role string, text string")])
    both = _told(turns).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), "turn", "role", "digest")

    def repair(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            place, state = 0, ""
            for edit in next(own)[1]:
                role, text = (None, "") if edit == INSERT else next(own)[2:]
                if edit == DELETE:
                    continue
                if edit != KEEP:
                    role = ROLES["a" if state == "u" else "u"]
                yield conv_id, place, edit, role, text
                place, state = place + 1, role[0]

    return _stream(ordered.select("conv_id", "audit", "role", "text"), schema, repair)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each repaired conversation's ``role:text`` lines.  Takes the
    result of :func:`repair_conversations` as it is, in its order."""
    schema = T.StructType([repaired.schema["conv_id"], *T.StructType.fromDDL("repaired_sha256 string")])

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, own in groupby(rows, itemgetter(0)):
            total, between = sha256(), ""
            for _, role, text in own:
                total.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, total.hexdigest()

    return _stream(repaired.select("conv_id", "role", "text"), schema, digest)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The plan of each conversation (see :func:`plan_repairs`) and a digest of
    what its repair leaves."""
    plans = plan_repairs(turns, conversations)
    digests = conversation_digests(repair_conversations(turns, plans)).withColumnRenamed("conv_id", "repaired_id")
    found = plans.join(digests, plans["conv_id"].eqNullSafe(digests["repaired_id"]), "left").drop("repaired_id")
    return found.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
