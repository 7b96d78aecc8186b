"""Pack tokenised documents into sequences of a fixed length, leaving little room empty.

The plan depends only on how many pieces there are of each length, so it is
made from that histogram (at most one entry for each length) and then applied
to all pieces in parallel. It follows linear grouping:

1. Large lengths are dealt into groups of equal cardinality and rounded up to
   the largest of their group, so few sizes remain.
2. Configurations of these sizes that fill a sequence best are chosen, each
   used as often as its sizes last.
3. The actual pieces take the places of their rounded sizes.
4. Small pieces go where they fit best, then into new sequences.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kartwheel.llm.work import saved
from kartwheel.sources.tables import table_path

GROUPS = 2048  # groups of large pieces; more groups round lengths up by less
SMALL = 16  # pieces up to 1/16 of a sequence are small

LONGEST = 500_000  # the faster library's stack doesn't hold much longer runs of white space

# Settings of a byte-level tokenizer, and how it splits a text into words.
BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def _byte_of() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable ones stand for themselves."""
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20, 0xAD)]
    return {chr(b): b for b in plain} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def _fast_encoder(settings: dict) -> tiktoken.Encoding | None:
    """The same tokenizer in a library that is several times faster, if that can have the same results.

    It merges the pair with the lowest id first. So ids must rise with the merges.
    """
    model = settings["model"]
    if model["type"] != "BPE" or model.get("ignore_merges") or model.get("dropout") \
            or not BYTE_LEVEL.items() <= (settings["pre_tokenizer"] or {}).items() \
            or any(settings[x] for x in ("normalizer", "post_processor", "truncation", "padding")):
        return None
    merged = [model["vocab"]["".join(pair)] for pair in model["merges"] if not isinstance(pair, str)]
    special, byte_of = {x["content"] for x in settings["added_tokens"]}, _byte_of()
    ids = {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    if merged != sorted(merged) or len(merged) + 256 != len(ids) or max(ids[bytes([b])] for b in range(256)) > merged[0]:
        return None
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})


@cache
def load_encoder(path: str) -> Callable[[str], list[int]]:
    """What gives a text's token ids as the tokenizer stored in ``path`` does."""
    tokenizer = Tokenizer.from_file(path)
    settings = json.loads(tokenizer.to_str())
    special, fast = [x["content"] for x in settings["added_tokens"]], _fast_encoder(settings)

    def encode(text: str) -> list[int]:
        if fast is None or len(text) > LONGEST or any(x in text for x in special):
            return tokenizer.encode(text).ids
        return fast.encode_ordinary(text)
    return encode


def _pieces(path: str, capacity: int, with_ids: bool):
    """Tokenise, cut what is longer than a sequence, and number equal lengths within the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(path)
        part = TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            for low in range(0, len(batch), 512):
                rows, owned = [], []
                some = batch.slice(low, 512)
                for doc_id, text in zip(some.column("doc_id").to_pylist(),
                                        some.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), 0], dtype="<u4")
                    start, length = 0, (len(ids) - 1) % capacity + 1
                    piece = 0
                    while start < len(ids):
                        own = ids[start:start + length]
                        rows.append((doc_id, piece, start, length, zlib.crc32(own.tobytes()), part,
                                     seen[length]))
                        seen[length] += 1
                        if with_ids:
                            owned.append(own)
                        start, length, piece = start + length, capacity, piece + 1
                columns = [pa.array(x, kind) for x, kind in zip(zip(*rows), (
                    pa.int64(), pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()))]
                names = ["doc_id", "piece", "start", "length", "ids_crc32", "part", "place"]
                if with_ids:
                    bounds = np.concatenate([[0], np.cumsum(columns[3].to_numpy())])
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(bounds, pa.int32()), pa.array(np.concatenate(owned).astype(np.int32))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(columns, names)
    return run


def _grouped(counts: dict[int, int]) -> dict[int, list[list[int]]]:
    """Rounded size -> [length, count] of the pieces rounded up to it, largest first."""
    share = max(1, -(-sum(counts.values()) // GROUPS))
    groups: dict[int, list[list[int]]] = defaultdict(list)
    size, room = 0, 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                size, room = length, share
            take = min(left, room)
            groups[size].append([length, take])
            left, room = left - take, room - take
    return groups


def _best_configuration(sizes: list[int], counts: dict[int, int], capacity: int) -> Counter[int]:
    """The largest size and those that best fill the rest; sizes are in falling order."""
    goal = capacity - sizes[0]
    mask = (1 << (goal + 1)) - 1
    sums = [1]  # bit s: some choice among the sizes so far has the sum s
    used = sizes[bisect_left(sizes, -goal, key=lambda x: -x):]
    for i, size in enumerate(used):
        reach = sums[-1]
        for _ in range(min(goal // size, counts[size] - (size == sizes[0]))):
            reach |= reach << size & mask
        sums.append(reach)
        if reach >> goal:
            used = used[:i + 1]
            break
    total = sums[-1].bit_length() - 1
    chosen = Counter([sizes[0]])
    for size, before in zip(reversed(used), reversed(sums[:len(used)])):
        while not before >> total & 1:
            chosen[size] += 1
            total -= size
    return chosen


def pack_plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where pieces go, from the number of pieces of each length.

    Each row ``length, first, n, sequence, offset`` places the pieces number
    ``first`` to ``first + n - 1`` of a length into the ``n`` sequences from
    ``sequence`` on, at ``offset``. Rows are ordered by length and ``first``.
    """
    large = {x: n for x, n in counts.items() if x > capacity // SMALL}
    groups = _grouped(large)
    left = {size: sum(n for _, n in own) for size, own in groups.items()}
    sizes = sorted(left, reverse=True)
    runs: list[tuple[int, list[int]]] = []  # so many sequences hold pieces of these lengths
    while sizes:
        chosen = _best_configuration(sizes, left, capacity)
        times = min(left[size] // n for size, n in chosen.items())
        for size, n in chosen.items():
            left[size] -= n * times
        sizes = [x for x in sizes if left[x]]
        slots = list(chosen.elements())
        while times:  # as long as each slot takes pieces of one length
            n, own = times, []
            need = Counter(slots)
            for size, slots_of_it in need.items():
                n = min(n, max(1, groups[size][-1][1] // slots_of_it))
            for size in slots:
                queue = groups[size]
                take = next(x for x in reversed(queue) if x[1] >= n)
                take[1] -= n
                own.append(take[0])
                groups[size] = [x for x in queue if x[1]]
            runs.append((n, own))
            times -= n

    rooms: dict[int, list[tuple[int, list[int]]]] = defaultdict(list)
    for n, own in runs:
        rooms[capacity - sum(own)].append((n, own))
    free = sorted(rooms)
    for length in sorted((x for x in counts if x not in large), reverse=True):
        n = counts[length]
        while n:
            at = bisect_left(free, length)
            if at == len(free):
                each = min(n, capacity // length)
                n_new, own = n // each, [length] * each
                room, n = capacity - each * length, n - n_new * each
            else:
                room = free[at]
                n_there, there = rooms[room].pop()
                n_new, own = min(n, n_there), [*there, length]
                if n_there > n_new:
                    rooms[room].append((n_there - n_new, there))
                if not rooms[room]:
                    free.pop(at)
                room, n = room - length, n - n_new
            if not rooms[room]:
                insort(free, room)
            rooms[room].append((n_new, own))

    rows, placed, sequence = [], Counter(), 0
    for n, own in (run for some in rooms.values() for run in some):
        offset = 0
        for length in own:
            rows.append((length, placed[length], n, sequence, offset))
            placed[length] += n
            offset += length
        sequence += n
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _place(plan: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = (plan[:, 0] << 44) + plan[:, 1]
        for batch in batches:
            length, number = (batch.column(x).to_numpy() for x in ("length", "number"))
            row = plan[np.searchsorted(order, (length << 44) + number, side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 3] + number - row[:, 1]), pa.array(row[:, 4])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def packed(docs: DataFrame, tokenizer: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for all rows of ``docs``.

    A document is the token ids of ``text`` (null: none) and an id 0 at its
    end. One longer than ``capacity`` is cut into pieces of that length, of
    which the first may be shorter. The pieces of a sequence follow each other
    from offset 0 without gaps. ``tokenizer`` is a JSON file of the
    tokenizers library that every executor can open; the names of its special
    tokens in a text become those tokens. Null and repeated document ids are
    kept as they are. ``with_ids`` adds ``ids``, the token ids of the piece.
    """
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    own = ["ids"] if with_ids else []
    pieces = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _pieces(tokenizer, capacity, with_ids), f"{columns}, part int, place long{', ids array<int>' * with_ids}"), "pieces")
    shares = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shares = saved(shares.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))),
                   "shares")
    # At most one row for each length up to the capacity.
    counts = {r.length: r.n for r in shares.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    numbered = pieces.join(shares.drop("n"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", *own, (F.col("place") + F.col("before")).alias("number"))
    return numbered.mapInArrow(_place(pack_plan(counts, capacity)),
                               f"{columns}{', ids array<int>' * with_ids}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences of 2048 ids: where each piece of each document goes."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
