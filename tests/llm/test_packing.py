"""Packing: every token once, no gaps, no overfull sequence, and close to the least number."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kartwheel.llm import packing


def unrolled(plan: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    bins = defaultdict(list)
    for length, _, n, sequence, offset in plan.tolist():
        for i in range(n):
            bins[sequence + i].append((offset, length))
    return bins


@pytest.mark.parametrize("kind", ["mixed", "few", "equal", "halves", "small", "one", "none"])
def test_plan_is_whole_and_tight(kind):
    rng = random.Random(1)
    lengths = {"mixed": [min(2048, 1 + int(rng.lognormvariate(6.5, 1))) for _ in range(20000)],
               "few": [rng.randint(1, 2048) for _ in range(30)], "equal": [700] * 5000,
               "halves": [rng.choice([1024, 1025, 1023]) for _ in range(999)],
               "small": [rng.randint(1, 60) for _ in range(5000)], "one": [2048], "none": []}[kind]
    plan = packing.pack_plan(Counter(lengths), 2048)
    bins = unrolled(plan)
    assert Counter(x for own in bins.values() for _, x in own) == Counter(lengths)
    for own in bins.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    for length in set(lengths):  # the pieces of a length are numbered without gaps
        rows = plan[plan[:, 0] == length]
        assert rows[0, 1] == 0 and (rows[1:, 1] == (rows[:, 1] + rows[:, 2])[:-1]).all()
    least = -(-sum(lengths) // 2048)
    if kind in ("mixed", "small"):
        assert len(bins) <= least * 1.002 + 1


def test_packed_rows(spark):
    text = "The quick brown fox. "
    rows = [(1, text * 900, "x"), (2, text, "y"), (2, text, "y"), (None, None, None), (5, "", "z"),
            (6, "<|endoftext|> é \n\n  1234", "z"), (7, "a" + " " * 1_100_000 + "b", "z"),
            (8, "\n" * 1_100_000, "z")]
    folder = os.environ["TOKENIZER_DIR"]
    out = packing.packed(spark.createDataFrame(rows, "doc_id long, text string, part string"),
                         f"{folder}/byte_bpe_50k.json").collect()
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    expected = Counter()
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "").ids, 0], "<u4")
        cuts = sorted({0, *range(len(ids), 0, -2048)})
        for piece, (low, high) in enumerate(zip(cuts, cuts[1:])):
            expected[doc_id, piece, low, high - low, zlib.crc32(ids[low:high].tobytes())] += 1
    assert Counter(tuple(r[:5]) for r in out) == expected
    ends = defaultdict(int)
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_faster_encoder_has_the_same_ids():
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    encode, tokenizer = packing.load_encoder(path), Tokenizer.from_file(path)
    rng = random.Random(2)
    parts = [" ", " ", " ", "\n", "\t", "\r\n", "\u00a0", "\u3000", "\x1c", "\x85", "word", "It's", "'", "42", "é", "漢字",
             "--", ".", "?!", "Größe", "ſÿǅ", "\U0001f600", "<|endoftext|>", "\u0301", "\u200b", "\0"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert encode(text) == tokenizer.encode(text).ids, repr(text)


def test_no_documents(spark):
    out = packing.packed(spark.createDataFrame([], "doc_id long, text string"),
                         os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    assert out.count() == 0
