"""Encode text with the pieces of a SentencePiece vocabulary, and decode it again.

The encoding is the most probable sequence of pieces, found by a streaming
Viterbi pass: it looks back no further than the longest piece, and ids are
given out once the best paths to all positions in that window run through one
boundary. Only text that repeats one pattern on and on can put that off. A space is such a boundary where no piece goes on
behind it; stretches between spaces are encoded once for each block of texts.

Spaces become a marker character, with one more before the text. Characters
without a piece are encoded as bytes, so decoding returns every text exactly.
"""

from __future__ import annotations

import math
import os
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.llm.text_arrays import (Texts, binary_column, byte_prefix, list_column, ranges,
                                       span_hashes, text_blocks)
from kartwheel.sources.tables import table_path

SPACE = "▁"  # stands for a space in pieces
KEPT, LONG = 400_000, 64  # stretches of up to so many bytes whose ids a worker remembers


class Vocabulary:
    """Pieces with their ids and log probabilities, and the ids of single bytes."""

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.table: dict[str, tuple[int, float]] = {}
        self.bytes = [0] * 256
        self.raw: list[bytes] = []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.raw.append(bytes([int(piece[1:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                self.raw.append(b"")
            else:
                score = model.get_score(i)
                # A vocabulary of merges is ranked, not weighted: rank r has a share of about 1 / r.
                score = -math.log(2 - score) if score == int(score) else score
                self.table[piece] = (i, score)
                self.raw.append(piece.replace(SPACE, " ").encode())
        self.byte_score = 2 * min(score for _, score in self.table.values())
        self.longest = max(map(len, self.table))
        self.spaces_lead = not any(SPACE in piece.lstrip(SPACE) for piece in self.table)
        # A tree of characters: the id and score of the piece that ends at a node (or -1), and the nodes behind it.
        self.tree: dict[str, tuple[int, float, dict]] = {}
        for piece in sorted(self.table):  # a piece comes after its beginnings
            below = self.tree
            for n, letter in enumerate(piece, 1):
                if letter not in below:
                    below[letter] = (*self.table.get(piece[:n], (-1, 0.0)), {})
                below = below[letter][2]
        self.seen: dict[int, bytes] = {}  # ids of stretches, by their hash

    def encode(self, text: str) -> list[int]:
        """Ids of the most probable pieces; a literal marker in ``text`` must be ``\\0`` + marker."""
        if len(text) <= self.longest:
            return self._encode_short(text)
        tree, ids = self.tree, []
        score, back = {0: 0.0}, {}
        done, size, limit = 0, len(text), 4 * self.longest
        for start in range(size):
            here, below, end = score.pop(start), tree, start
            for letter in text[start:start + self.longest]:
                if letter not in below:
                    break
                piece, own, below = below[letter]
                end += 1
                if piece >= 0 and (end not in score or here + own > score[end]):
                    score[end] = here + own
                    back[end] = (start, piece)
            if start + 1 not in score:  # nothing ends here but the single character, as bytes
                score[start + 1] = here + self.byte_score
                back[start + 1] = (start, -1)
            if len(back) > limit:  # after a vain attempt, wait for twice as many positions
                done = self._commit(text, done, score, back, ids)
                limit = max(4 * self.longest, 2 * len(back))
        self._commit(text, done, {size: 0.0}, back, ids)
        return ids

    def _encode_short(self, text: str) -> list[int]:
        """The same for a text within one window: nothing needs to be given out before its end."""
        tree, size, never = self.tree, len(text), -math.inf
        score, back, pieces = [never] * (size + 1), [0] * (size + 1), [-1] * (size + 1)
        score[0] = 0.0
        for start in range(size):
            here, below, end = score[start], tree, start
            for letter in text[start:]:
                if letter not in below:
                    break
                piece, own, below = below[letter]
                end += 1
                if piece >= 0 and here + own > score[end]:
                    score[end], back[end], pieces[end] = here + own, start, piece
                if not below:
                    break
            if score[start + 1] == never:
                score[start + 1], back[start + 1] = here + self.byte_score, start
        ids, at = [], size
        while at:
            start = back[at]
            ids += [pieces[at]] if pieces[at] >= 0 else [self.bytes[x] for x in reversed(text[start:at].encode())]
            at = start
        return ids[::-1]

    def _commit(self, text: str, done: int, score: dict, back: dict, ids: list[int]) -> int:
        """Give out the ids up to the last boundary that the paths to all open positions share."""
        open_ = sorted(score)
        while len(open_) > 1:
            start = back[open_.pop()][0]
            at = bisect_left(open_, start)
            if at == len(open_) or open_[at] != start:
                open_.insert(at, start)
        boundary = at = open_[0]
        path = []
        while at > done:
            start, piece = back[at]
            path.append([piece] if piece >= 0 else [self.bytes[x] for x in text[start:at].encode()])
            at = start
        for own in reversed(path):
            ids.extend(own)
        for at in [x for x in back if x <= boundary]:
            del back[at]
        return boundary

    def stretch_ids(self, raw: bytes) -> list[int]:
        """Ids of a stretch of plain text; markers that the text itself holds become bytes."""
        text = raw.decode("utf-8", "replace")
        if SPACE not in text:
            return self.encode(text.replace(" ", SPACE))
        ids: list[int] = []
        for i, part in enumerate(text.split(SPACE)):
            ids += [self.bytes[x] for x in SPACE.encode()] if i else []
            ids += self.encode(part.replace(" ", SPACE))
        return ids


def _stretches(texts: Texts, spaces_lead: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with a space before each text, where each stretch starts, and each text's bounds there."""
    sizes = np.diff(texts.bounds)
    full = sizes > 0
    data = np.insert(texts.data, texts.bounds[:-1][full], 0x20)
    bounds = np.concatenate([[0], np.cumsum(sizes + full)])
    begin = np.zeros(len(data), dtype=bool)
    if spaces_lead:
        begin = data == 0x20
        begin[1:] &= data[:-1] != 0x20
    begin[bounds[:-1][full]] = True
    return data, np.flatnonzero(begin), bounds


@cache
def load_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a file, loaded once by a worker, with the stretches it has seen."""
    return Vocabulary(path)


def encoded(texts: Texts, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block of texts, one after the other, and how many each text has."""
    data, starts, bounds = _stretches(texts, vocabulary.spaces_lead)
    ends = np.append(starts[1:], len(data))[:len(starts)]
    hashes, first, which = np.unique(span_hashes(byte_prefix(data), starts, ends),
                                     return_index=True, return_inverse=True)
    own, seen = [], vocabulary.seen
    if len(seen) > KEPT:
        seen.clear()
    for h, low, high in zip(hashes.tolist(), starts[first].tolist(), ends[first].tolist()):
        ids = seen.get(h)
        if ids is None:
            ids = np.array(vocabulary.stretch_ids(data[low:high].tobytes()), np.int32).tobytes()
            if high - low <= LONG:
                seen[h] = ids
        own.append(ids)
    sizes = np.fromiter(map(len, own), np.int64, len(own)) // 4
    flat = np.frombuffer(b"".join(own), np.int32)
    ids = flat[ranges((np.cumsum(sizes) - sizes)[which], sizes[which])]
    before = np.concatenate([[0], np.cumsum(sizes[which])])
    return ids, np.diff(before[np.searchsorted(starts, bounds)])


def decoded(ids: np.ndarray, counts: np.ndarray, raw: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, one after the other, and their bounds."""
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    flat = np.frombuffer(b"".join(raw), np.uint8)
    data = flat[ranges((np.cumsum(sizes) - sizes)[ids], sizes[ids])]
    bounds = np.concatenate([[0], np.cumsum(sizes[ids])])[np.concatenate([[0], np.cumsum(counts)])]
    keep = np.ones(len(data), dtype=bool)
    keep[bounds[:-1][counts > 0]] = False  # the space before each text
    return data[keep], bounds - np.concatenate([[0], np.cumsum(counts > 0)])


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``row, ids`` for each row of ``docs``: all its columns as a struct, and the ids of ``text``.

    A null or empty text has no ids. ``model`` is a SentencePiece file that
    every executor can open.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                ids, counts = encoded(texts, vocabulary)
                yield pa.RecordBatch.from_arrays([
                    batch.column("row").slice(texts.first_row, len(texts)),
                    list_column(ids, counts, pa.int32())], ["row", "ids"])

    return rows.mapInArrow(run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>")


def decode(rows: DataFrame, model: str) -> DataFrame:
    """``row, ids, text`` for ``row, ids`` as :func:`encode` returns them; no ids are an empty text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = load_vocabulary(model).raw
        for batch in batches:
            for low in range(0, len(batch), 512):
                some = batch.slice(low, 512)
                column = some.column("ids")
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                data, bounds = decoded(column.flatten().to_numpy(), counts, raw)
                yield pa.RecordBatch.from_arrays(
                    [some.column("row"), column, binary_column(data, bounds).cast(pa.string())], ["row", "ids", "text"])

    return rows.select("row", "ids").mapInArrow(
        run, f"row {rows.schema['row'].dataType.simpleString()}, ids array<int>, text string")


def piece_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them returns its text."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select(
        "doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("before"))
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    ids = encode(docs, model).select(F.struct("row.doc_id", "row.before").alias("row"), "ids")
    return decode(ids, model).select(
        "row.doc_id", F.size("ids").cast("long").alias("n_ids"), "ids",
        (F.xxhash64("text") == F.col("row.before")).alias("exact"))
