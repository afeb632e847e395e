"""Benchmark decontamination: one Aho-Corasick automaton over the words of all test items.

Every run of ten words of an item is a pattern. Words become single characters, so that the automaton steps once for
each word of a text; its matches map back to the words, and these to the characters of the text as it was.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read, stored
from sluice.llm.words import ALPHANUMERIC, find_words, text_bytes, text_slices, words_before

WORDS = 10
# Bytes of item text in one automaton. A larger benchmark is scanned for in several passes.
AUTOMATON_BYTES = 8 << 20


class ItemAutomaton:
    """Finds the word windows of test items (item_id, text)."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        import ahocorasick

        found = []
        for item, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            found.append((item, find_words(data, np.array([0, len(data)]), ALPHANUMERIC)[2]))
        self.words = np.unique(np.concatenate([np.empty(0, np.uint64), *(h for _, h in found)]))
        self.automaton = ahocorasick.Automaton()
        windows: dict[str, set] = {}
        for item, hashes in found:
            text = self.characters(hashes)
            for i in range(max(1, len(text) - WORDS + 1) if text else 0):
                windows.setdefault(text[i:i + WORDS], set()).add(item)
        for window, ids in windows.items():
            self.automaton.add_word(window, (len(window), ids))
        self.automaton.make_automaton()
        self.empty = not windows

    def characters(self, hashes: np.ndarray) -> str:
        """One character for each word; all words that no item has are the first character."""
        if not len(self.words) or not len(hashes):
            return ""
        place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        codes = np.where(self.words[place] == hashes, place + 2, 1)
        return (codes + 0x800 * (codes >= 0xD800)).astype("<u4").tobytes().decode("utf-32-le")  # no surrogates

    def hits(self, text: str) -> tuple[list[tuple[int, int]], set]:
        """Runs of words covered by windows, as (first, behind the last), and the items that the windows are from."""
        runs, ids = [], set()
        for end, (length, items) in self.automaton.iter(text):
            start, end = end + 1 - length, end + 1
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append((start, end))
            ids |= items
        return runs, ids


def _scanned(automaton: ItemAutomaton, batches) -> Iterator[tuple]:
    """For each slice: the batch, its offsets, word starts and ends, each row's first word, and each row's hits."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, hashes = find_words(data, offsets, ALPHANUMERIC)
        first = words_before(starts, offsets)
        text = automaton.characters(hashes)
        hits = [automaton.hits(text[a:z]) if z > a and not automaton.empty else ([], set())
                for a, z in zip(first.tolist(), first[1:].tolist())]
        yield batch, data, offsets, starts, ends, first, hits


SPANS = pa.list_(pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))


def _reported(shared):
    def scan(batches) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, starts, ends, first, hits in _scanned(shared.value, batches):
            rows = []
            for row, (runs, _) in enumerate(hits):
                low, word = offsets[row], first[row]
                chars = np.append(0, np.cumsum((data[low:offsets[row + 1]] & 0xC0) != 0x80)) if runs else None
                rows.append([(a, z - 1, int(chars[starts[word + a] - low]), int(chars[ends[word + z - 1] - low])) for a, z in runs])
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_words": np.diff(first).astype(np.int64),
                "n_hit": pa.array([sum(z - a for a, z in runs) for runs, _ in hits], pa.int64()),
                "items": pa.array([sorted(ids - {None}) for _, ids in hits], pa.list_(pa.string())),
                "spans": pa.array([[dict(zip(("first_word", "last_word", "start", "end"), s)) for s in r] for r in rows], SPANS)})
    return scan


def _merged(batches) -> Iterator[pa.RecordBatch]:
    """Joins each row's spans that overlap or touch, as a single automaton does, and counts their words."""
    for batch in batches:
        rows = []
        for spans in batch.column("spans").to_pylist():
            runs = []
            for span in sorted(spans, key=lambda s: s["first_word"]):
                if not runs or span["first_word"] > runs[-1]["last_word"] + 1:
                    runs.append(span)
                elif span["last_word"] > runs[-1]["last_word"]:
                    runs[-1] |= {"last_word": span["last_word"], "end": span["end"]}
            rows.append(runs)
        hit = [sum(s["last_word"] + 1 - s["first_word"] for s in runs) for runs in rows]
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"), "n_hit": pa.array(hit, pa.int64()),
                               "items": batch.column("items"), "spans": pa.array(rows, SPANS)})


def _automata(benchmark: DataFrame) -> Iterator:
    """Broadcast automata, each over a bounded share of the items; almost always one."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-2 * size // AUTOMATON_BYTES) if size > AUTOMATON_BYTES else 1
    for i in range(passes):
        share = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == i) if passes > 1 else items
        yield benchmark.sparkSession.sparkContext.broadcast(ItemAutomaton([tuple(r) for r in share.collect()]))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, items, spans) for every row of documents (doc_id, text).

    Words are runs of letters, digits and anything beyond ASCII, in lower case. A word is hit if ten words in a row around
    it are also in a benchmark item (item_id, text), or a whole item of fewer words. `items` are the sorted item_ids
    found, `spans` the runs of hit words and their places in the text in code points, the end exclusive. Null and
    empty texts have no words. Items without an item_id are found, but not named. Repeated rows are rows of their
    own, and other columns are ignored.
    """
    schema = "doc_id long, n_words long, n_hit long, items array<string>, spans array<struct<first_word:long,last_word:long,start:long,end:long>>"
    rows = documents.select(F.col("doc_id").cast("long"), "text")
    automata = list(_automata(benchmark))
    if len(automata) == 1:
        return rows.mapInArrow(_reported(automata[0]), schema)
    rows = rows.withColumn("row_key", F.monotonically_increasing_id())
    ids = stored(rows, "decontamination")
    keyed = ids.select("row_key", "text", F.col("doc_id").alias("own"))
    found = [keyed.select(F.col("row_key").alias("doc_id"), "text").mapInArrow(_reported(a), schema) for a in automata]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    every = every.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.sum("n_hit").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("spans")).alias("spans")).mapInArrow(_merged, schema)
    return every.withColumnRenamed("doc_id", "row_key").join(keyed.select("row_key", "own"), "row_key").select(
        F.col("own").alias("doc_id"), "n_words", "n_hit", "items", "spans")


def without_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of documents whose text has no word hit by the benchmark, with all their columns."""
    def clean(shared):
        def keep(batches) -> Iterator[pa.RecordBatch]:
            for batch, *_, hits in _scanned(shared.value, batches):
                yield batch.filter(pa.array([not runs for runs, _ in hits], pa.bool_()))
        return keep
    for automaton in _automata(benchmark):
        documents = documents.mapInArrow(clean(automaton), documents.schema)
    return documents


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document are in test items, and a digest of these items."""
    rows = benchmark_hits(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
