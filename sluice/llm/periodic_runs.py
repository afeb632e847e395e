"""Stretches of a text that repeat a few words over and over, and the text without the repeats.

A dictionary of basic factors names every stretch of 1, 2, 4, ... words, so that equal stretches of one text have equal
names. Where a stretch of b words comes again q words later, with b / 2 < q <= b, the two overlap or touch, and q is a
period there. Neighbouring places with one q are one run, as far as it goes, and since each q belongs to one b, no run is
found twice. A stretch that comes but once in its text is part of no longer one that comes again, so few places are left
after the first lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.words import SPACED, find_words, mix, text_bytes, text_slices, words_before

LEAST_WORDS = 6
LEAST_PERIODS = 4
COLUMNS = "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string"
SCHEMA = pa.schema([("doc_id", pa.int64()),
                    ("runs", pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))),
                    ("collapsed", pa.string())])


def find_runs(names: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, sorted by start and period.

    `rows` holds the offsets of the texts in the sequence of word names; no run reaches over a text's end.
    """
    text = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    at = np.arange(len(names))
    names = mix(names ^ mix(text.astype(np.uint64)))
    found = [np.empty((3, 0), np.int64)]
    size = 1
    while len(at):
        order = np.argsort(names, kind="stable")
        again = np.flatnonzero(names[order[1:]] == names[order[:-1]])
        place, following = order[again], order[again + 1]
        gap = np.zeros(len(at), np.int64)
        gap[place] = at[following] - at[place]
        known = np.zeros(len(at), bool)
        known[place] = known[following] = True

        near = np.flatnonzero((gap > size // 2) & (gap <= size))
        start, period = at[near], gap[near]
        first = np.ones(len(near), bool)
        first[1:] = (np.diff(start) != 1) | (np.diff(period) != 0)
        first = np.flatnonzero(first)
        last = np.append(first[1:], len(near)) - 1 if len(near) else first
        start, length, period = start[first], start[last] - start[first] + size + period[first], period[first]
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([start[long], length[long], period[long]]))

        # stretches of twice the size, in texts that hold enough of them
        at, names = at[known], names[known]
        second = np.minimum(np.searchsorted(at, at + size), max(len(at) - 1, 0))
        double = (at[second] == at + size) & (text[at[second]] == text[at]) & (np.diff(rows)[text[at]] > LEAST_PERIODS * size)
        at, names = at[double], mix(names[double] + np.uint64(size)) ^ names[second[double]]
        size *= 2
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _kept_text(data: np.ndarray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces; `rows` holds the rows' offsets in the words."""
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[kept]
    starts, ends = starts[kept], ends[kept]
    ends = ends + (np.append(row[1:], -1) == row)  # with one byte of white space, but for a row's last word
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).view(bool)
    text = np.where(SPACED[data[inside]], data[inside], np.uint8(0x20))
    sizes = np.zeros(len(rows), np.int64)
    np.add.at(sizes, row + 1, ends - starts)
    return pa.StringArray.from_buffers(len(rows) - 1, pa.py_buffer(np.cumsum(sizes).astype(np.int32)), pa.py_buffer(text))


def _collapsed(batches) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, names = find_words(data, offsets, SPACED, None)
        rows = words_before(starts, offsets)
        start, length, period = find_runs(names, rows)
        edge = np.zeros(len(names) + 1, np.int64)
        np.add.at(edge, start + period, 1)
        np.add.at(edge, start + length, -1)
        text = _kept_text(data, rows, starts, ends, np.cumsum(edge[:-1]) == 0)
        first = np.searchsorted(start, rows)
        runs = pa.StructArray.from_arrays(
            [pa.array(x) for x in (start - np.repeat(rows[:-1], np.diff(first)), length, period)], ["start", "length", "period"])
        runs = pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), runs, text], schema=SCHEMA)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Every text's runs, and the text with only the first period of each run.

    Words are what white space separates. A run is a stretch of at least 6 words and 4 periods in which each word equals
    the one a period before it; the period is the smallest, and the stretch as long as can be. Runs may overlap. A word goes
    if any run holds it after its first period, and what stays is joined by single spaces.

    Returns doc_id, runs (start and length in words, from word 0, by start and period) and collapsed. Null and empty texts
    have no run and collapse to an empty text; repeated rows are texts of their own, and a missing doc_id stays missing.
    Other columns are ignored. Nothing is shuffled, and a task holds a few megabytes of text or the longest one.
    """
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_collapsed, COLUMNS)


def run_digests(documents: DataFrame) -> DataFrame:
    """For each text the number of runs, its longest one, and checksums of all runs and of the collapsed text.

    Of equally long runs the first counts, then the one with the smallest period.
    """
    rank = lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period"))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    longest = F.array_min(F.transform("runs", rank))
    found = collapse_runs(documents).withColumn("longest", longest)
    length, period = -F.col("longest.l"), F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), length.alias("length"),
        period.alias("period"), F.expr("(-1000 * longest.l) div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
