"""The manifest against a hash tree built level by level in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from kartwheel.llm import manifest as m

KIND = "doc_id long, source string, lang string, n_chars long, text string, hash string"
COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    texts = [None if x is None else str(x) for x in row[:5]]
    return h(*["-" if x is None else f"{len(x.encode())}:{x}" for x in texts])


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each node the others of its pair on every level."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, own in enumerate(members):
            other = nodes[i ^ 1:][:1] if (i ^ 1) < len(nodes) else []
            for x in own:
                proofs[x] += other
        nodes = [h(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
        members = [sum(members[i:i + 2], []) for i in range(0, len(members), 2)]
    return nodes[0], proofs


def brute(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    ordered = [sorted(groups[x], key=lambda r: (r[0], leaf(r))) for x in names]
    trees = [tree([leaf(r) for r in own]) for own in ordered]
    root, above = tree([x for x, _ in trees])
    return {(r[0], leaf(r)): (subroot, root, [*proofs[i], *up])
            for own, (subroot, proofs), up in zip(ordered, trees, above) for i, r in enumerate(own)}


@pytest.mark.parametrize("digits", [2, 8])
def test_manifest_equals_plain_trees(spark, monkeypatch, digits):
    monkeypatch.setattr(m, "DIGITS", digits)
    rows = [(i * 3 - 50, f"s{i % 3}", ["en", "en", "de", None, "ñ", ""][i % 6], i, "téxt " * (i % 9), "x")
            for i in range(150)]
    rows += [(900, None, "single", None, None, None), (901, "", "Z", 0, "", "x"), (902, "a", "Z", 1, "b", "x"),
             (903, "a", "Z", 1, "b", "x")]
    frame = spark.createDataFrame(rows, KIND)
    wanted = brute(rows)
    got = m.manifest(frame, COLUMNS).withColumn("folded", m.folded(m.F.col("leaf"), m.F.col("proof"))).collect()
    assert len(got) == len(rows)
    for r in got:
        subroot, root, others = wanted[r.doc_id, r.leaf]
        assert (r.subroot, r.root, r.folded) == (subroot, root, root)
        assert [x for x in (s.before + s.after for s in r.proof) if x] == others


def test_repeated_rows_one_row_and_none(spark):
    rows = [(1, "a", "en", 3, "abc", None)] * 3 + [(None, None, None, None, None, None)]
    got = m.manifest(spark.createDataFrame(rows, KIND), COLUMNS).collect()
    assert len(got) == 4 and len({r.root for r in got}) == 1
    one = m.manifest(spark.createDataFrame(rows[:1], KIND), COLUMNS).collect()
    assert [(r.leaf, r.subroot, r.root, r.proof) for r in one] == [(leaf(rows[0]),) * 3 + ([],)]
    assert m.manifest(spark.createDataFrame([], KIND), COLUMNS).count() == 0
