"""Read rows that are sorted by a key as lots of whole groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

STEP = 256  # rows looked at together


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str],
                 lot_bytes: int) -> Iterator[pa.Table]:
    """Tables of about ``lot_bytes`` in which no group of equal long ``keys`` is cut.

    Memory is bounded by the lot and the largest group.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for at in range(0, len(batch), STEP):
            held.append(batch.slice(at, STEP))
            size += held[-1].nbytes
            if size < lot_bytes:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            columns = [table[key].to_numpy() for key in keys]
            change = np.flatnonzero(np.any([x[1:] != x[:-1] for x in columns], axis=0))
            if not len(change):
                continue
            whole = int(change[-1]) + 1
            yield table.slice(0, whole)
            held = table.slice(whole).combine_chunks().to_batches()
            size = sum(x.nbytes for x in held)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
