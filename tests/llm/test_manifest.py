"""The Merkle manifest against a plain recursive one."""

from __future__ import annotations

from hashlib import sha256

import pytest

from jobtrail.llm.dataset_manifest import audit_copy


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings from the bottom up."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for low in runs:
            for i in range(low, min(low + fanout, len(nodes))):
                for leaf in groups[i]:
                    proofs[leaf].append("".join(nodes[low:i] + nodes[i + 1 : low + fanout]))
        groups = [sum(groups[low : low + fanout], []) for low in runs]
        nodes = [digest(*nodes[low : low + fanout]) for low in runs]
    return nodes[0], proofs


def plain_manifest(rows: list[tuple], fanout: int) -> dict:
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = {}
    for lang in langs:
        own = sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:3])))
        trees[lang] = own, *plain_tree([leaf_of(r[:3]) for r in own], fanout)
    root, above = plain_tree([trees[lang][1] for lang in langs], fanout)
    out = []
    for lang, higher in zip(langs, above):
        own, subroot, proofs = trees[lang]
        out += [(r[0], leaf_of(r[:3]), subroot, root, digest(*proof, *higher), r[2] == r[3]) for r, proof in zip(own, proofs)]
    return sorted(out, key=str)


@pytest.mark.parametrize("fanout,block_depth", [(2, 1), (2, 2), (3, 1), (2, 13)])
def test_manifest_equals_a_plain_tree(spark, fanout, block_depth):
    # Made-up rows: groups of 1 to 23 rows, one without a name, one empty; null
    # ids, a repeated row and two texts for one id; every fifth row arrives changed.
    sizes = {"en": 23, None: 9, "": 1, "é": 6, "de": 2}
    rows = [(i * 7 % 50, lang, f"text {i}", f"text {i}" + "!" * (i % 5 == 0)) for lang, n in sizes.items() for i in range(n)]
    rows += [(3, "en", "a", "a"), (3, "en", "a", "a"), (3, "en", None, None), (None, "en", "x", "y"), (None, "de", None, "z")]
    frame = spark.createDataFrame(rows, "id bigint, lang string, text string, arrived string")
    found = audit_copy(frame, ["id", "lang", "text"], {"text": "arrived"}, "lang", "id", fanout, block_depth).collect()
    assert sorted(((r["id"], r["leaf"], r["subroot"], r["root"], r["proof_sha256"], r["verified"]) for r in found), key=str) == plain_manifest(rows, fanout)
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in found)


def test_manifest_of_nothing(spark):
    frame = spark.createDataFrame([], "id bigint, lang string, text string")
    assert audit_copy(frame, ["id", "lang", "text"], {}, "lang", "id").collect() == []
