"""Groups of near copies against exact comparisons over small invented texts, and the lines that are cut."""

from __future__ import annotations

import random
import re
import sys
from itertools import combinations

from pyspark.sql import functions as F

import corpus_pipeline
from kartwheel.llm import line_dedup
from kartwheel.llm.near_copies import near_copies


def edited_texts() -> list[str]:
    """Texts made up for the test: originals, each with copies that are edited in places of their own."""
    rng = random.Random(3)
    texts = []
    for n in range(12):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.choice([6, 40, 300]))]
        texts.append(" ".join(base))
        for _ in range(n):
            own = base[:]
            for _ in range(max(1, len(own) // 70)):
                own[rng.randrange(len(own))] = f"e{rng.randrange(10 ** 6)}"
            texts.append(" \n".join(own).upper())
    return [*texts, "", " \t", "one", "two words", None]


def exact_groups(texts: list[str | None], percent: int) -> set[frozenset[int]]:
    sets = []
    for x in texts:
        words = (x or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = {i: {i} for i in range(len(texts))}
    for a, b in combinations(group, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] is not group[b]:
            group[a] |= group[b]
            for i in group[b]:
                group[i] = group[a]
    return {frozenset(x) for x in group.values() if len(x) > 1}


def test_groups_equal_exact_comparison(spark):
    texts = edited_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "key long, text string")
    found = near_copies(rows).groupBy("component").agg(F.collect_list("key").alias("keys")).collect()
    expected = exact_groups(texts, 80)
    assert len(expected) > 5
    assert {frozenset(r["keys"]) for r in found} == expected


def test_line_stage_keeps_copied_texts_without_python_on_executors(spark, monkeypatch):
    """A notice on 12 sites goes; a text that 12 sites copied and edited stays (all made up for the test)."""
    copied = [" ".join(f"c{i}x{j}" for j in range(60)) for i in range(5)]
    rows = []
    for site in range(12):
        own = " ".join(f"s{site}x{j}" for j in range(30))
        rows.append((site, f"s{site}", f"{own}\nAll rights reserved"))
        rows.append((100 + site, f"s{site}", "\n".join([*copied, f"seen on {site}"])))
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")

    def refused(*_, **__):
        raise AssertionError("Python on the executors")
    for name in ("mapInArrow", "mapInPandas"):
        monkeypatch.setattr(type(docs), name, refused)
    out = corpus_pipeline.own_lines(spark, docs, "")
    plan = out._jdf.queryExecution().toString()
    assert "Arrow" not in plan and "Python" not in plan
    assert {r.doc_id: r.text for r in out.collect()} == {
        i: text.removesuffix("\nAll rights reserved") for i, _, text in rows}


def test_line_stage_moves_texts_three_times_at_most(spark, monkeypatch):
    """To find copies, to compare them, and to cut lines; without broadcasts, as with many documents."""
    moved = []

    def noted(df, purpose, save=line_dedup.saved):
        plan = df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
        moved.extend([purpose] * len(re.findall(r"\) Exchange\nInput.*\b(?:text|row)#", plan)))
        return save(df, purpose)
    for module in (corpus_pipeline, line_dedup, sys.modules[near_copies.__module__]):
        monkeypatch.setattr(module, "saved", noted, raising=False)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.createDataFrame([(i, f"s{i}", f"text {i}\nAll rights reserved") for i in range(12)],
                                     "doc_id long, source string, text string")
        out = noted(corpus_pipeline.own_lines(spark, docs, ""), "result")
        assert {r.text for r in out.collect()} == {f"text {i}" for i in range(12)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert 0 < len(moved) <= 3, moved
