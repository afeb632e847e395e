"""Sorted runs of suffixes that are front-coded, and their merge by a loser tree that knows common prefixes.

A run stores each suffix as the length it has in common with the one before and its remaining bytes. The merge
compares two suffixes only behind what both are known to share with the last one that was taken (Bingmann, Eberle
and Sanders, "Engineering Parallel String Sorting"), and so gives each suffix's common length with the one before
in the merged order without comparing it again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def common(a: bytes, b: bytes, known: int = 0) -> int:
    """The length of the longest common prefix, of which `known` bytes are known to be equal."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (differ.bit_length() + 7) // 8


def encode(suffixes: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Common lengths, full lengths (both under 256) and remaining bytes of sorted suffixes."""
    shared = [0, *(common(a, b) for a, b in zip(suffixes, suffixes[1:]))][:len(suffixes)]
    return bytes(shared), bytes(map(len, suffixes)), b"".join(s[n:] for s, n in zip(suffixes, shared))


def decode(shared: bytes, lengths: bytes, rest: bytes) -> Iterator[tuple[bytes, int]]:
    """Each suffix of a run and its common length with the one before."""
    last, at = b"", 0
    for known, length in zip(shared, lengths):
        last = last[:known] + rest[at:at + length - known]
        at += length - known
        yield last, known


def merge(runs: list[tuple[bytes, bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The merged order as (run of each suffix, its common length with the suffix before)."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    feeds = [decode(*run) for run in runs] + [iter(())] * (size - len(runs))
    heads: list[tuple[bytes | None, int]] = [next(feed, (None, 0)) for feed in feeds]
    text = [h[0] for h in heads]
    known = [0] * size  # with the last suffix taken

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two runs' heads; afterwards the loser's `known` is with the winner."""
        if text[a] is None or text[b] is None:
            return (b, a) if text[a] is None else (a, b)
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = text[a], text[b]
        at = common(x, y, known[a])
        if x[at:at + 1] > y[at:at + 1]:
            a, b = b, a
        known[b] = at
        return a, b

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if size > 1 else 0
    order, shared = [], []
    while text[best] is not None:
        order.append(best)
        shared.append(known[best])
        text[best], known[best] = next(feeds[best], (None, 0))
        node = (best + size) >> 1
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1
    return np.array(order, np.int64), np.array(shared, np.int64)
