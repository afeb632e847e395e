"""Anchors: positions that depend only on the bytes around them, so that equal passages have equal anchors.

Every window of WINDOW bytes names one anchor: the rightmost of its k-grams with the smallest hash. Neighbouring
windows mostly name the same one, so about one position in 85 is an anchor. `find_anchors` gives, for each run of
neighbouring windows with one anchor, a hash of the anchor's k-gram and a hash of all bytes that the run's windows
cover. Equal windows, wherever they stand, have anchors of equal k-gram hash.
"""

from __future__ import annotations

import numpy as np

from sluice.llm.words import BASE_INVERSE, mix, powers, prefix_sums

WINDOW = 200
GRAM = 32
PLACE = np.uint64((1 << 24) - 1)  # of a key's bits, those that hold the position
CHUNK = 1 << 20


def _window_minima(keys: np.ndarray, width: int) -> np.ndarray:
    """The smallest key of each `width` neighbouring ones, by prefix and suffix minima of blocks."""
    count = len(keys) - width + 1
    blocks = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(keys)] = keys
    blocks = blocks.reshape(-1, width)
    prefix = np.minimum.accumulate(blocks, axis=1).ravel()
    suffix = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(suffix[:count], prefix[width - 1:width - 1 + count])


def _chunk_anchors(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Prefix sums, the inverse powers for them, k-gram hashes, and each window's anchor, as if it were one text."""
    sums = prefix_sums(data)
    inverse = powers(BASE_INVERSE, len(sums))
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(sums) - GRAM])
    places = np.arange(len(grams), dtype=np.uint64)
    least = _window_minima((grams & ~PLACE) | (PLACE - places), WINDOW - GRAM + 1)
    at = (PLACE - (least & PLACE)).astype(np.int64)
    return sums, inverse, grams, at


def find_anchors(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows: row, first (window's start in the row), count (of windows), lead (bytes from there to the
    anchor), gram and span (hashes).

    No window reaches over a row's end. Chunks bound the memory: a run that crosses the end of one becomes two.
    """
    found = []
    for low in range(0, max(0, len(data) - WINDOW + 1), CHUNK):
        chunk = data[low:low + CHUNK + WINDOW - 1]
        sums, inverse, grams, at = _chunk_anchors(chunk)
        starts = np.arange(low, low + len(at))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(np.clip(offsets, low, low + len(at))))
        valid = starts + WINDOW <= offsets[row + 1]
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1]) | (row[1:] != row[:-1])
        first = np.flatnonzero(new & valid)
        # a run ends where the next one begins or where the row has no more windows
        ends = np.flatnonzero(np.append(new[1:] | ~valid[1:], True) & valid) + 1
        to = ends + WINDOW - 1
        span = mix((sums[to] - sums[first]) * inverse[first] + (to - first).astype(np.uint64))
        found.append((row[first], starts[first] - offsets[row[first]], ends - first, at[first] - first, grams[at[first]], span))
    names = ("row", "first", "count", "lead", "gram", "span")
    if not found:
        return dict(zip(names, (np.empty(0, k) for k in (*[np.int64] * 4, *[np.uint64] * 2))))
    return dict(zip(names, map(np.concatenate, zip(*found))))
