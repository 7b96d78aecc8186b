"""Fingerprints: the right edited texts, equal for equal texts, and apart for unrelated ones."""

from __future__ import annotations

import hashlib

from kartwheel.llm import fingerprints


def test_edited_texts_and_likeness(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text")
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()),
                  key=lambda r: (r[0] is None, -(r[0] or 0), r[1].encode()))
    expected = []
    for i, (doc_id, text) in enumerate(rows):
        after = rows[(i + 1) % len(rows)][1]
        n = len(text) // 3
        edited = text[:len(text) - n] + after[:n]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    known = fingerprints.lexicon(docs)
    out = fingerprints.fingerprint_pairs(docs, known).collect()
    assert sorted((tuple(r[:3]) for r in out), key=repr) == sorted(expected, key=repr)
    prints = {}
    by_id = dict(rows)
    for r in out:
        if rows.count((r.doc_id, by_id[r.doc_id])) == 1 and sum(i == r.doc_id for i, _ in rows) == 1:
            assert prints.setdefault(by_id[r.doc_id], r.fingerprint) == r.fingerprint
    long = [r for r in out if r.n_chars > 300]
    assert sum(r.near_edited for r in long) > 0.35 * len(long)
    assert sum(r.near_next for r in long) < 0.1 * len(long)
    assert sum(r.near_edited > r.near_next for r in long) > 0.9 * len(long)


def test_few_rows(spark):
    one = spark.createDataFrame([(7, "abc def", 1)], "doc_id long, text string, part int")
    known = fingerprints.lexicon(one)
    row = fingerprints.fingerprint_pairs(one, known).first()
    assert row.edited_sha256 == hashlib.sha256(b"abc dab").hexdigest() and row.near_next == 1.0
    assert fingerprints.fingerprint_pairs(one.limit(0), fingerprints.lexicon(one.limit(0))).count() == 0
    nulls = spark.createDataFrame([(None, None), (None, None)], "doc_id long, text string")
    assert {r.near_edited for r in fingerprints.fingerprint_pairs(nulls, known).collect()} == {1.0}
