"""Near-duplicate groups against brute force over small invented texts."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from kartwheel.llm import near_dedup
from kartwheel.llm.work import components


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < 5:
        return frozenset([tuple(words)])
    return frozenset(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def test_groups_equal_brute_force(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SETS", 16)  # so that the copies below need blocks
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(6))
    base = [word() for _ in range(200)]
    texts: list[str | None] = [None, "", " \n", "One two", "one TWO", "É a", "é a"]
    for _ in range(120):  # copies made up for the test, with more or fewer edits
        own = base[:]
        for _ in range(rng.randint(0, 8)):
            own[rng.randrange(len(own))] = word()
        texts.append(rng.choice([" ", "\n"]).join(own))
    texts += [" ".join(word() for _ in range(rng.randint(1, 90))) for _ in range(40)]
    texts += [texts[10], texts[10].upper(), " ".join(base * 30)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4) \
        .write.parquet(str(tmp_path / "documents.parquet"))
    sets = [shingles(x) for x in texts]
    group = list(range(len(texts)))
    for _ in texts:
        before = group[:]
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
        if before == group:
            break
    got = {r.doc_id: r for r in near_dedup.near_dedup_report(spark, str(tmp_path)).collect()}
    assert len(set(group)) > 60 and max(map(group.count, group)) > 20
    for i, x in enumerate(sets):
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(x), group[i], group[i] == i)


@pytest.mark.parametrize("percent", [30, 50, 80, 85, 95, 100])
def test_few_similar_sets_share_no_band(percent):
    bands, size = near_dedup.bands_for(percent)
    assert (1 - (percent / 100) ** size) ** bands <= 1e-4


def test_null_and_repeated_ids(spark):
    text = "a b c d e f g h"
    rows = [(None, text, 1), (4, text, 2), (4, text, 3), (4, "q r s t u v w", 4), (None, None, 5)]
    out = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, bands int"))
    sizes = sorted(r["count"] for r in out.where("component is not null").groupBy("component").count()
                   .collect())
    assert out.count() == 5 and sizes == [1, 3]


def test_long_chain_is_one_component(spark):
    links = spark.range(2000).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    out = components(links)
    assert out.count() == 2001
    assert out.select("component").distinct().count() == 1


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    assert near_dedup.near_dedup_report(spark, str(tmp_path)).count() == 0
