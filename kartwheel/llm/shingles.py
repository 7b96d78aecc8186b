"""Word-shingle sets of texts and their fast similarity sketches.

A sketch has ``size`` coordinates. In each round every shingle is thrown into
one bin, and a bin keeps the smallest hash of the first round that reaches it.
After ``size`` random rounds, ``size`` further rounds throw all shingles into
one given bin each, so every coordinate is filled whatever the set's size.
Two sets agree in a coordinate with a probability equal to their Jaccard
similarity, and the share of agreeing coordinates is concentrated around it.
"""

from __future__ import annotations

import numpy as np

from kartwheel.llm.text_arrays import Texts, mix, random_words, ranges, words


def shingle_sets(texts: Texts, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, sorted within it, and the set sizes.

    Words are split at ASCII white space with A-Z lower-cased. A text with
    fewer than ``width`` words has one shingle, its whole word sequence; a
    text without words has none.
    """
    found = words(texts, fold=True)
    n = found.counts
    weights = random_words(2, width)
    hashes = np.concatenate([found.hashes, np.zeros(width, np.uint64)])
    with np.errstate(over="ignore"):
        full = n >= width
        at = ranges(found.bounds[:-1][full], n[full] - width + 1)
        value = np.zeros(len(at), np.uint64)
        for j in range(width):
            value += hashes[at + j] * weights[j]
        short = np.flatnonzero((n > 0) & ~full)
        rest = np.zeros(len(short), np.uint64)
        for j in range(width - 1):
            inside = n[short] > j
            rest += np.where(inside, hashes[found.bounds[short] + j] * weights[j], 0).astype(np.uint64)
        rest += n[short].astype(np.uint64)
    owner = np.concatenate([np.repeat(np.flatnonzero(full), n[full] - width + 1), short])
    value = mix(np.concatenate([value, rest]))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return value[fresh], np.bincount(owner[fresh], minlength=len(texts))


def sketches(shingles: np.ndarray, sizes: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` 32-bit coordinates for each set; all zero for an empty set."""
    full = np.iinfo(np.uint64).max
    out = np.full(len(sizes) * size, full, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    missing = np.where(sizes > 0, size, 0)
    for turn in range(2 * size):
        if turn:
            keep = missing[owner] > 0
            owner, shingles = owner[keep], shingles[keep]
        if not len(owner):
            break
        value = mix(shingles, turn + 1)
        if turn < size:
            place = owner * size + ((value >> np.uint64(32)) * np.uint64(size)
                                    >> np.uint64(32)).astype(np.int64)
        else:
            place = owner * size + (turn - size)
        # Values of one round share its number, so a filled bin never changes later.
        value = (np.uint64(turn) << np.uint64(48)) | (mix(value, 7) >> np.uint64(16))
        free = out[place] == full
        place = place[free]
        np.minimum.at(out, place, value[free])
        missing = np.where(sizes > 0, (out.reshape(-1, size) == full).sum(axis=1), 0)
    out[out == full] = 0
    return (mix(out) >> np.uint64(32)).astype(np.uint32).reshape(-1, size)
