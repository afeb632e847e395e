"""Removal of long passages that occur more than once, to the byte, by a distributed merge sort of suffixes.

A byte goes if a string of 200 bytes that covers it also starts anywhere else in the corpus. Sorting the suffix of
every byte would move hundreds of times the corpus, so the sort gets only those suffixes that it has to decide:

1. Anchors (see `anchors`) split the possible 200-byte strings of every text into runs that share an anchor. Equal
   strings share an anchor of equal k-gram, so a run whose k-gram is unique is unique. If all the bytes of a run
   occur again, it is settled too. Only hashes travel, each at most once from a slice of texts.
2. What is left are runs at the edges of repeated passages. Their suffixes, taken from the anchor on, are sorted in
   the tasks, exchanged as front-coded runs and merged by a loser tree (see `suffix_runs`). The merge yields how
   far neighbours agree behind the anchor; hashes of the bytes before it tell how far they agree there. Both
   together decide every string.
3. The repeated runs go back to their texts, where the covered bytes are taken out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.anchors import WINDOW, find_anchors
from sluice.llm.suffix_runs import encode, merge
from sluice.llm.tables import read, stored
from sluice.llm.words import mix, text_bytes, text_slices
from sluice.session import shuffle_partitions

RUN = "row_key long, first int, count int, lead int, gram long, open boolean, settled boolean"
OPEN_ROWS = 1 << 14


def _packed(columns: dict[str, np.ndarray], part: np.ndarray, parts: int) -> pa.RecordBatch:
    """One row for each part that has entries, with every column's values as bytes."""
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1)).tolist()
    cuts = [(i, order[a:z]) for i, (a, z) in enumerate(zip(cuts, cuts[1:])) if z > a]
    return pa.record_batch({"part": pa.array([i for i, _ in cuts], pa.int32())} | {
        name: pa.array([values[x].tobytes() for _, x in cuts], pa.binary()) for name, values in columns.items()})


def _unpacked(batches, kinds: dict[str, type]) -> dict[str, np.ndarray]:
    parts = list(batches)
    return {name: np.frombuffer(b"".join(x for b in parts for x in b.column(name).to_pylist()), kind)
            for name, kind in kinds.items()}


ENTRY = {"key": np.int64, "first": np.int32, "count": np.int32, "lead": np.int32, "gram": np.uint64, "span": np.uint64,
         "sure": np.bool_}


def _runs_of_windows(parts: int):
    """Deals every text's runs by k-gram. Of equal runs in a slice one is compared; the others are sure already."""
    def deal(batches) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = find_anchors(*text_bytes(batch.column("text")))
            if not len(found["row"]):
                continue
            _, at, back, count = np.unique(found["span"], return_index=True, return_inverse=True, return_counts=True)
            found["key"] = np.asarray(batch.column("row_key"))[found["row"]]
            found["sure"] = count[back] > 1
            again = np.ones(len(back), bool)
            again[at] = False
            part = (found["gram"] >> np.uint64(20)) % np.uint64(parts)
            found["gram"][again] = 0  # not to be compared
            part[again] = np.arange(again.sum(), dtype=np.uint64) % np.uint64(parts)
            yield _packed({k: found[k].astype(t) for k, t in ENTRY.items()}, part, parts)
    return deal


def _first_verdicts(batches) -> Iterator[pa.RecordBatch]:
    """Runs of windows that are settled as repeated, and those whose k-gram occurs with other surroundings, too."""
    e = _unpacked(batches, ENTRY)
    skip = e["gram"] == 0
    rest = np.flatnonzero(~skip)
    order = rest[np.lexsort((e["span"][rest], e["gram"][rest]))]
    gram, span = e["gram"][order], e["span"][order]
    new_gram, new_span = np.ones(len(order), bool), np.ones(len(order), bool)
    new_gram[1:] = gram[1:] != gram[:-1]
    new_span[1:] = new_gram[1:] | (span[1:] != span[:-1])
    of_gram, of_span = np.cumsum(new_gram) - 1, np.cumsum(new_span) - 1
    repeated = (np.bincount(of_span) > 1) | (np.bincount(of_span, e["sure"][order]) > 0)
    settled = repeated[of_span]
    is_open = new_span & (np.bincount(of_gram[new_span])[of_gram] > 1)  # one of each surroundings
    told = settled | is_open
    at = np.concatenate([order[told], np.flatnonzero(skip)])
    more = int(skip.sum())
    is_open, settled = np.append(is_open[told], np.zeros(more, bool)), np.append(settled[told], np.ones(more, bool))
    for i in range(0, len(at), 1 << 16):
        x = slice(i, i + (1 << 16))
        yield pa.record_batch({"row_key": e["key"][at[x]], "first": e["first"][at[x]], "count": e["count"][at[x]],
                               "lead": e["lead"][at[x]], "gram": e["gram"][at[x]].view(np.int64),
                               "open": is_open[x], "settled": settled[x]})


SORTED = ("shared", "lengths", "rest", "befores", "before_lengths", "keys", "firsts", "settled")


def _sorted_runs(parts: int):
    """Each task's undecided suffixes, from the anchor on, in sorted and front-coded runs, dealt by k-gram."""
    def deal(batches) -> Iterator[pa.RecordBatch]:
        found: list[list[tuple]] = [[] for _ in range(parts)]
        held = 0
        for batch in text_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            keys, undecided = batch.column("row_key").to_pylist(), batch.column("undecided").to_pylist()
            for low, key, runs in zip(offsets.tolist(), keys, undecided):
                for r in runs:
                    begin, anchor = low + r["first"], low + r["first"] + r["lead"]
                    suffix = data[anchor:begin + r["count"] + WINDOW - 1].tobytes()
                    part = ((r["gram"] >> 20) & ((1 << 44) - 1)) % parts
                    found[part].append((suffix, data[begin:anchor].tobytes(), key, r["first"], r["settled"]))
                held += len(runs)
            if held > 1 << 18:
                yield from _coded(found)
                found, held = [[] for _ in range(parts)], 0
        yield from _coded(found)
    return deal


def _coded(found: list[list[tuple]]) -> Iterator[pa.RecordBatch]:
    rows = []
    for part, entries in enumerate(found):
        if entries:
            entries.sort()
            suffixes, befores, keys, firsts, settled = zip(*entries)
            rows.append((part, *encode(suffixes), b"".join(befores), bytes(map(len, befores)),
                         np.array(keys, np.int64).tobytes(), np.array(firsts, np.int32).tobytes(), bytes(settled)))
    if rows:
        part, *columns = zip(*rows)
        yield pa.record_batch({"part": pa.array(part, pa.int32())} |
                              {name: pa.array(c, pa.binary()) for name, c in zip(SORTED, columns)})


def _merged_verdicts(batches) -> Iterator[pa.RecordBatch]:
    """Merges the sorted runs and tells which windows of the undecided runs occur again."""
    rows = [r for b in batches for r in b.to_pylist()]
    if not rows:
        return
    run, shared = merge([(r["shared"], r["lengths"], r["rest"]) for r in rows])
    order = np.argsort(np.argsort(run, kind="stable"))  # of the merged suffixes, in the runs one after the other
    joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), kind)
    after, before = (joined(n, np.uint8)[order].astype(np.int64) for n in ("lengths", "before_lengths"))
    lengths = joined("before_lengths", np.uint8).astype(np.int64)
    ends, befores = np.cumsum(lengths)[order], joined("befores", np.uint8)
    keys, firsts, settled = joined("keys", np.int64)[order], joined("firsts", np.int32)[order], joined("settled", np.bool_)[order]

    # blocks end where the k-gram changes: suffixes with other k-grams share under 32 bytes
    low, edges = 0, np.append(np.flatnonzero(shared < 32)[1:], len(run))
    while low < len(run):
        high = int(edges[min(np.searchsorted(edges, low + OPEN_ROWS), len(edges) - 1)])
        x = slice(low, high)
        again = _repeated(shared[x], after[x], before[x], ends[x], befores) & ~settled[x, None]
        edge = np.diff(np.pad(again, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        entry, first = np.nonzero(edge == 1)
        _, last = np.nonzero(edge == -1)
        # a window that begins `lead` bytes before the anchor begins `before - lead` bytes behind the run's first
        yield pa.record_batch({"row_key": keys[x][entry],
                               "first": (firsts[x][entry] + before[x][entry] - (last - 1)).astype(np.int32),
                               "count": (last - first).astype(np.int32)})
        low = high


def _repeated(shared, after, before, ends, befores) -> np.ndarray:
    """For each suffix and each number of bytes before its anchor, whether the window from there occurs again."""
    count, most = len(shared), int(before.max(initial=0))
    again = np.zeros((count, most + 1), bool)
    rows = np.arange(count, dtype=np.int64)
    left = np.zeros(count, np.uint64)  # of the bytes from the window's begin to the anchor
    for lead in range(most + 1):
        if lead:
            live = before >= lead
            left[live] = mix(left[live] + befores[ends[live] - lead].astype(np.uint64) + np.uint64(1))
        has = np.flatnonzero((before >= lead) & (after + lead >= WINDOW))
        group = np.maximum.accumulate(np.where(shared < WINDOW - lead, rows, 0))  # equal behind the anchor
        _, back, number = np.unique(mix(left[has]) + group[has].astype(np.uint64), return_inverse=True, return_counts=True)
        again[has, lead] = number[back] > 1
    return again


def _without_repeats(batches) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        runs = batch.column("runs")
        row = np.repeat(np.arange(len(batch)), np.asarray(runs.value_lengths().fill_null(0)))
        flat = runs.flatten()
        begin = offsets[row] + np.asarray(flat.field("first"))
        end = begin + np.asarray(flat.field("count")) + WINDOW - 1
        steps = np.bincount(begin, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
        gone = np.cumsum(steps)[:len(data)] > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1]
        rows = offsets[:-1][np.diff(offsets) > 0]
        starts[rows] = gone[rows]
        removed, spans = np.append(0, np.cumsum(gone)), np.append(0, np.cumsum(starts))
        kept, at = data[~gone], offsets - removed[offsets]
        texts = [kept[a:z].tobytes() for a, z in zip(at.tolist(), at[1:].tolist())]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(offsets), "n_removed": np.diff(removed[offsets]),
            "n_spans": np.diff(spans[offsets]), "kept": pa.array(texts, pa.binary())})


def without_repeats(documents: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for every row of documents (doc_id, text).

    `kept` holds the UTF-8 bytes of the text without those covered by a 200-byte string that also starts anywhere
    else, in the same text or another, whether or not that place is itself removed; it may end within a character.
    Overlapping repeats count, nothing reaches over a text's end, and of exact copies of 200 bytes or more nothing is
    kept. Null is an empty text. Repeated rows and repeated or missing doc_ids are rows of their own. Other columns
    are ignored.
    """
    parts = shuffle_partitions(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("row_key", F.xxhash64("doc_id", "text"))
    binary = lambda names: ", ".join(["part int", *(f"{n} binary" for n in names)])

    runs = stored(texts.mapInArrow(_runs_of_windows(parts), binary(ENTRY)).repartition(parts, "part")
                  .mapInArrow(_first_verdicts, RUN), "repeat_runs")
    undecided = runs.where("open").groupBy("row_key").agg(
        F.collect_set(F.struct("first", "count", "lead", "gram", "settled")).alias("undecided"))
    one_each = texts.join(undecided, "row_key").select("row_key", "text", "undecided")
    decided = (one_each.mapInArrow(_sorted_runs(parts), binary(SORTED)).repartition(parts, "part")
               .mapInArrow(_merged_verdicts, "row_key long, first int, count int"))
    repeated = stored(runs.where("settled").select("row_key", "first", "count").unionByName(decided), "repeat_verdicts")

    by_text = repeated.groupBy("row_key").agg(F.collect_set(F.struct("first", "count")).alias("runs"))
    return texts.join(by_text, "row_key", "left").select("doc_id", "text", "runs").mapInArrow(
        _without_repeats, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document, and the digest of what it leaves."""
    rows = without_repeats(read(spark, folder, "documents"))
    return rows.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
