"""The repair of conversations against every possible edit."""

from __future__ import annotations

import random
import re
from hashlib import sha256

from jobtrail.llm import conversation_repair as repair


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """All edits with few insertions, one after another."""
    found = []

    def go(at: int, told: str, cost: int, audit: str, inserted: int) -> None:
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", told):
            found.append((cost, audit))
        if inserted < 3:
            for role in "ua":
                go(at, told + role, cost + 3, audit + "I", inserted + 1)
        if at == len(turns):
            return
        initial, fault = turns[at]
        go(at + 1, told, cost + 4, audit + "D", inserted)
        if fault in ("", "truncated"):
            more = 3 * (fault == "truncated")
            go(at + 1, told + initial, cost + more, audit + "K", inserted)
            for role in "ua":
                go(at + 1, told + role, cost + 3 + more, audit + "R", inserted)

    go(0, "", 0, "", 0)
    return min(found)


def test_cheapest_edits(monkeypatch):
    dice = random.Random(4)
    for piece in (1, 2, 256):
        monkeypatch.setattr(repair, "PIECE_TURNS", piece)
        for _ in range(60):
            turns = [(dice.choice("suuaax"), dice.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(dice.randrange(5))]
            assert repair.lightest_repair(turns) == plain_repair(turns)
    monkeypatch.setattr(repair, "PIECE_TURNS", 256)
    assert repair.lightest_repair([("u", ""), ("a", "")] * 2000) == (0, "K" * 4000)


def test_faults_and_repairs(spark):
    # Made-up chats: sound, with faults, without speakers, with a gap, all lost.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello. "),
        (2, 5, "user", "Why?"), (2, 5, "user", "Why?"), (2, 8, "user", "So"), (2, 9, "assistant", " \n"),
        (3, None, None, None), (3, 1, "assistant", "Yes."), (None, 1, "tool", "42."), (4, None, "user", "Ok."),
    ]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn int, role string, text string")
    ids = spark.createDataFrame([(1,), (5,), (5,)], "conv_id bigint")
    found = {r["conv_id"]: tuple(r)[1:] for r in repair.repair_report(frame, ids).collect()}

    def digest(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hi!\nassistant:Hello. ")),
        2: (2, 1, 1, 1, 2, 14, "KDRD", digest("user:Why?\nassistant:So")),
        3: (0, 1, 0, 0, 1, 7, "DIK", digest("user:\nassistant:Yes.")),
        4: (0, 0, 0, 0, 0, 3, "KI", digest("user:Ok.\nassistant:")),
        5: (0, 0, 0, 0, 0, 0, "", digest("")),
        None: (0, 0, 0, 0, 0, 4, "D", digest("")),
    }


def test_no_conversations(spark):
    frame = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert repair.repair_report(frame, frame).collect() == []
