"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from kartwheel.llm import ranked_search as search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def brute(items: list[tuple], docs: list[tuple], top: int) -> list[tuple]:
    words = [(i, TERM.findall((text or "").translate(UPPER))) for i, text, *_ in docs]
    n_docs, n_terms = sum(1 for _, x in words if x), sum(len(x) for _, x in words)
    held = Counter(w for _, x in words for w in set(x))
    counts = [(i, len(x), Counter(x)) for i, x in words]
    out = []
    for item, text, *_ in set(items):
        own = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
               for w in set(TERM.findall((text or "").translate(UPPER)))}
        scored = []
        for i, n, tf in counts:
            score = sum(w * (10**9 * tf[t] // (1000 * tf[t] + 20 * (50 + 50 * n * n_docs // n_terms)))
                        for t, w in own.items() if tf[t])
            if score > 0 and i is not None:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def corpus(n: int) -> list[tuple]:
    rng = random.Random(5)
    words = [f"{'ÉéñT'[i % 4]}{i}x" for i in range(400)]
    docs = [(i, " ".join(rng.choices(words, [1 / (j + 1) for j in range(400)], k=rng.randint(1, 60))), i)
            for i in range(n)]
    return docs + [(n, None, 0), (n + 1, "", 0), (n + 2, "--- !", 0), (n + 3, docs[7][1], 0), (n + 4, docs[7][1], 0),
                   (None, docs[7][1], 0), (n + 5, "t3x " * 5000, 0)]


@pytest.mark.parametrize("limits", [(512, 20_000), (7, 200)])
def test_ranks_equal_scoring_every_pair(spark, monkeypatch, limits):
    monkeypatch.setattr(search, "ITEMS", limits[0])
    monkeypatch.setattr(search, "OPENING", limits[1])
    monkeypatch.setattr(search, "LOT", 300)
    docs = corpus(1500)
    items = [(i, docs[i * 31][1], "x") for i in range(30)] + [
        (30, None, "x"), (31, "unheard of", "x"), (32, docs[7][1].upper(), "x"), (33, "T3x é0x t3x", "x")]
    items += items[:2]
    got = search.ranked_search(spark.createDataFrame(items, "item_id long, text string, rank string"),
                               spark.createDataFrame(docs, "doc_id long, text string, score int"), top=9)
    assert sorted(map(tuple, got.collect())) == brute(items, docs, 9)


def test_no_items_or_no_documents(spark):
    items = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert search.ranked_search(items.limit(0), docs).count() == 0
    assert search.ranked_search(items, docs.limit(0)).count() == 0
    assert [tuple(r) for r in search.ranked_search(items, docs).collect()] == brute([(1, "some text")], [(1, "some text")], 50)
