"""Plain versions of the corpus operators, for comparison."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

UNBLANK = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def repeats(texts: dict[int, str | None], size: int) -> dict[int, list[bool]]:
    """For each text, which words a smaller key already has in a window."""
    seen, out = {}, {}
    for key in sorted(texts):
        words = UNBLANK.findall(texts[key] or "")
        out[key] = [False] * len(words)
        for i in range(len(words) - size + 1):
            if seen.setdefault(tuple(words[i : i + size]), key) < key:
                out[key][i : i + size] = [True] * size
    return out


def components(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    """Each text's number of shingles and smallest linked key."""
    sets, root = {}, {}
    for key, text in texts.items():
        words = UNBLANK.findall(lower(text))
        sets[key] = {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
        root[key] = key

    def find(key):
        while root[key] != key:
            key = root[key]
        return key

    holders = defaultdict(list)
    for key in sorted(sets):
        for other, common in Counter(o for x in sets[key] for o in holders[x]).items():
            if 100 * common >= percent * (len(sets[key]) + len(sets[other]) - common):
                low, high = sorted((find(key), find(other)))
                root[high] = low
        for x in sets[key]:
            holders[x].append(key)
    return {key: (len(sets[key]), find(key)) for key in sets}


def test_hits(text: str | None, items: list[tuple], size: int) -> tuple[int, int, list[str]]:
    """Words, words in an item's window, and the items found."""
    words, hit, found = ALPHANUMERIC.findall(lower(text)), set(), set()
    for name, item in items:
        other = ALPHANUMERIC.findall(lower(item))
        width = min(size, len(other))
        wanted = {tuple(other[i : i + width]) for i in range(len(other) - width + 1)} if other else set()
        for i in range(len(words) - width + 1) if wanted else []:
            if tuple(words[i : i + width]) in wanted:
                hit.update(range(i, i + width))
                found.add(name)
    return len(words), len(hit), sorted(str(x) for x in found if x is not None)


test_hits.__test__ = False
