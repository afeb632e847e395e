"""Mixing of texts from sources, which may overlap, so that each source gets its share of the words.

Texts are summed up by the set of sources that they belong to. Between these sets and the sources runs a flow of words
at least cost: a set gives its words once for nothing, and each further copy costs more than the one before, so nothing
is repeated as long as unused words can fill a source's quota, if need be by sending other words elsewhere. The texts
that make up a set's last, incomplete copy are drawn by a seeded hash: all below a cut that is searched with sums over
ever narrower ranges of hashes. Texts are never sorted or gathered.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Sequence
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read, stored

HASH_BITS = 60
STEP_BITS = 12
WEIGHTS = (3, 1, 2)
TOTAL = Fraction(3, 2)  # words in the mix for each word there is
COPIES = 2


def shared_out(sizes: dict, weights: Sequence[int], total: Fraction, copies: int) -> dict[object, Fraction]:
    """Each source's part of `total` by weight, but at most `copies` times its size; the others share what is over.

    Weights are dealt to the sources in order of their names, None last, and repeat.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    found: dict[object, Fraction] = {}
    while open_ := [s for s in names if s not in found]:
        unit = Fraction(total - sum(found.values())) / sum(weight[s] for s in open_)
        full = {s: Fraction(copies * sizes[s]) for s in open_ if unit * weight[s] > copies * sizes[s]}
        found |= full or {s: unit * weight[s] for s in open_}
    return found


def route(sizes: dict[str, tuple[int, list]], quotas: dict, copies: int) -> dict[str, dict]:
    """How many words each set of sources gives to each of its sources, as a flow of least cost.

    `sizes` has each set's words and sources. Paths that add words are taken from the cheapest on: those over first copies
    until none is left, then those over second ones, and so on. A path may send words of other sets to other sources.
    """
    flow = {key: dict.fromkeys((s for s in sources if s in quotas), 0) for key, (_, sources) in sizes.items()}
    members: dict = {}
    for key, to in flow.items():
        for source in to:
            members.setdefault(source, []).append(key)
    wanted = dict(quotas)
    for _ in range(copies):
        spare = {key: size for key, (size, _) in sizes.items()}
        while path := _path(flow, members, spare, wanted):
            moved = [flow[key][source] for source, key in zip(path[1::2], path[2::2])]
            amount = min(spare[path[0]], wanted[path[-1]], *moved)
            spare[path[0]] -= amount
            wanted[path[-1]] -= amount
            for i in range(0, len(path), 2):
                flow[path[i]][path[i + 1]] += amount
                if i:
                    flow[path[i]][path[i - 1]] -= amount
    return flow


def _path(flow: dict, members: dict, spare: dict, wanted: dict) -> list | None:
    """The shortest way from a set with spare words to a source that wants some: set, source, set, ..., source."""
    queue = deque((key,) for key, words in spare.items() if words)
    seen, reached = {path[0] for path in queue}, set()
    while queue:
        path = queue.popleft()
        for source in flow[path[-1]]:
            if source in reached:
                continue
            reached.add(source)
            if wanted[source]:
                return [*path, source]
            for key in members[source]:
                if key not in seen and flow[key][source]:
                    seen.add(key)
                    queue.append((*path, source, key))
    return None


def _small_table(session: SparkSession, rows: list[tuple], schema: pa.Schema) -> DataFrame:
    """A table of rows from Spark's driver, of a size that Spark knows; so it is broadcast to joins if small enough."""
    return session.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else
                                            [pa.array([], f.type) for f in schema], schema=schema))


def _longs(*names: str) -> pa.Schema:
    return pa.schema([(names[0], pa.string()), *((n, pa.int64()) for n in names[1:])])


def _cuts(texts: DataFrame, needed: dict[str, int]) -> list[tuple]:
    """(key, hash, words, tied): the texts of `key` below the hash, and `words` of the `tied` ones at it, are as many
    words as needed."""
    session = texts.sparkSession
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranges = [(key, 0, 1 << HASH_BITS, words) for key, words in needed.items()]
    found = []
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        if not ranges:
            break
        plan = _small_table(session, ranges, _longs("key", "low", "high", "needed"))
        sums = texts.join(plan, "key").where("hash >= low and hash < high").groupBy(
            "key", "needed", F.shiftright("hash", shift).alias("part")).agg(
            F.sum("size").alias("size"), F.min("hash").alias("first"), F.max("hash").alias("last"))
        sums = sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        ranges = []
        for r in sums.where("before <= needed and needed < before + size").collect():
            if r["first"] == r["last"]:
                found.append((r["key"], r["first"], r["needed"] - r["before"], r["size"]))
            else:
                ranges.append((r["key"], r["part"] << shift, (r["part"] + 1) << shift, r["needed"] - r["before"]))
    return found


def mix(texts: DataFrame, quotas: dict[str | None, int], copies: int = COPIES, seed: int = 0) -> DataFrame:
    """(doc_id, size, sources, taken): how many words of each text go into a mix with `quotas` words of each source.

    `texts` has doc_id, size (words) and sources (an array of names, null among them); it is read several times, so store
    it first if it takes long to compute. A text gives 0 to `copies` times its size, and its words count for one of its
    sources each. Quotas are met exactly as far as there are words. One text of each set of sources may be taken in part.
    The same seed draws the same texts. Rows with equal doc_id and size are drawn together, and if they are the last, each
    gives an equal part, rounded down. Texts without size, or without a source that has a quota, give nothing. Other columns are ignored.

    Spark's driver gets one row for each set of sources that occurs, whatever the number of texts.
    """
    names = F.array_sort(F.array_distinct(F.coalesce("sources", F.expr("cast(array() as array<string>)"))))
    rows = texts.select(
        "doc_id", F.coalesce(F.col("size").cast("long"), F.lit(0)).alias("size"), "sources", F.to_json(names).alias("key"),
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 64 - HASH_BITS).alias("hash"))
    sums = sorted(rows.groupBy("key").agg(F.sum("size")).collect())  # of equally good flows, every run finds the same
    sizes = {key: (size, json.loads(key)) for key, size in sums}
    taken = {key: sum(to.values()) for key, to in route(sizes, quotas, copies).items() if sizes[key][0]}
    cuts = _cuts(rows, {key: words % sizes[key][0] for key, words in taken.items()})
    plan = _small_table(texts.sparkSession, [(key, taken[key] // sizes[key][0], *rest) for key, *rest in cuts],
                        _longs("key", "whole", "cut", "words", "tied"))
    part = F.expr("case when hash < cut then size when hash = cut then cast(size as decimal(19,0)) * words div tied else 0 end")
    return rows.join(plan, "key", "left").select(
        "doc_id", "size", "sources", F.coalesce(F.col("whole") * F.col("size") + part, F.lit(0)).alias("taken"))


def count_words(text: Column) -> Column:
    """The number of stretches without white space; null has none."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(marks, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all documents with half as many words again, in which sources weigh 3, 1, 2, 3, ..., none above two copies."""
    documents = stored(read(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), count_words(F.col("text")).alias("size"), F.array("source").alias("sources")), "mixing")
    sizes = {r["source"]: r["size"] for r in documents.groupBy(F.col("sources")[0].alias("source")).agg(
        F.sum("size").alias("size")).collect()}
    targets = shared_out(sizes, WEIGHTS, TOTAL * sum(sizes.values()), COPIES)
    known = _small_table(spark, [(s, sizes[s], float(t)) for s, t in targets.items()],
                         _longs("source", "source_size").append(pa.field("target", pa.float64())))
    mixed = mix(documents, {s: int(t) for s, t in targets.items()})
    return mixed.join(known, F.col("sources")[0].eqNullSafe(F.col("source")), "left").select(
        "doc_id", "size", "source_size", "target", "taken")
