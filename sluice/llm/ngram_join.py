"""Documents whose sets of word n-grams are alike: an exact Jaccard join by a blocked sparse matrix product.

The document by n-gram incidence matrix is multiplied with its transpose, but only where an entry can matter:

1. Every text becomes a set of n-gram hashes. Equal sets are one row of the matrix, named by the set's own hash.
2. Columns have one order for all rows: by hash, with the most frequent n-grams last. Two sets of similarity 0.75
   or more share an n-gram among the first quarter of either, so only these entries take part. They are dealt to
   blocks of columns, and each block keeps the columns that hold two rows or more.
3. The first product links each row only with one pivot per column, which is linear in the entries. Rows found to
   be alike are one component from then on.
4. The second product pairs the rows of a column that are in different components. A column's position in both
   rows bounds what the rows can still share; pairs below the bound that their sizes call for are discarded.
5. What is left is compared by parity bits (each n-gram flips one bit, so the bits that differ never exceed the
   n-grams that differ), then exactly.

No true link between components is lost. Hashes have 64 bits: two different sets are taken for equal with odds of
1 in 2**64 for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from sluice.llm.components import connected
from sluice.llm.tables import read, stored
from sluice.llm.words import SPACED, find_words, mix, powers, text_bytes, text_slices, words_before
from sluice.session import shuffle_partitions

WORDS = 5
# Links need 100 * shared >= 75 * united, so that for sizes m and n: 7 * shared >= 3 * (m + n).
PERCENT = 75
# So many of the most frequent n-grams come last in the order of columns; this bounds what is broadcast (2 MB).
FREQUENT = 1 << 18
PROFILE_BYTES = 2 << 20  # of text in which frequent n-grams are looked for
ENTRY_BYTES = 1 << 20  # of text whose n-grams are held at once
PARITY = ("p0", "p1", "p2", "p3")
ORDER_KEY = np.uint64(0xA0761D6478BD642F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int = WORDS) -> list[np.ndarray]:
    """The sorted distinct n-gram hashes of every row; a row of fewer words has one, a row without words none."""
    starts, _, hashes = find_words(data, offsets, SPACED)
    first = words_before(starts, offsets)
    weights = powers(ORDER_KEY, size + 1)
    count = max(0, len(hashes) - size + 1)
    grams = np.zeros(count, np.uint64)
    for i in range(size):
        grams += hashes[i:i + count] * weights[i]
    grams = mix(grams)
    sets = []
    for a, z in zip(first[:-1].tolist(), first[1:].tolist()):
        if z - a >= size:
            sets.append(np.unique(grams[a:z - size + 1]))
        elif z > a:
            short = (hashes[a:z] * weights[:z - a]).sum(dtype=np.uint64, keepdims=True)
            sets.append(mix(short + np.uint64(z - a)))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def set_name(grams: np.ndarray) -> int:
    """A signed 64-bit number for the set."""
    return int(mix(mix(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))).view(np.int64)[0])


def parity_bits(grams: np.ndarray) -> bytes:
    """At least eight bits for each n-gram, a power of two of them; each n-gram flips one."""
    size = max(64, 1 << (8 * len(grams) - 1).bit_length())
    flips = np.bincount((grams >> np.uint64(8)) & np.uint64(size - 1), minlength=size) & 1
    return np.packbits(flips.astype(np.uint8), bitorder="little").tobytes()


def parity_words(grams: np.ndarray) -> np.ndarray:
    """256 parity bits as four numbers, which Spark can compare within a join."""
    flips = np.bincount((grams >> np.uint64(8)) & np.uint64(255), minlength=256) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def differing_bits(a: bytes, b: bytes) -> int:
    """A lower bound of the n-grams in one set only; the longer bits are folded to the length of the shorter."""
    x, y = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len)
    if len(y) > len(x):
        y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)
    return int(np.bitwise_count(x ^ y).sum())


def _profiles(batches) -> Iterator[pa.RecordBatch]:
    """Size, name and bits of every row's set; a slice's last row carries the n-grams that are frequent in it."""
    for batch in text_slices(batches, size=PROFILE_BYTES):
        sets = shingle_sets(*text_bytes(batch.column("text")))
        grams, counts = np.unique(np.concatenate(sets), return_counts=True)
        frequent = [None] * (len(sets) - 1) + [grams[counts > 1].view(np.int64)]
        words = np.array([parity_words(s) for s in sets])
        yield pa.record_batch({
            "doc_id": batch.column("doc_id").cast(pa.int64()),
            "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
            "set_id": pa.array([set_name(s) if len(s) else None for s in sets], pa.int64()),
            "bits": pa.array([parity_bits(s) if len(s) else None for s in sets], pa.binary()),
            "frequent": pa.array(frequent, pa.list_(pa.int64())),
        } | {name: words[:, i] for i, name in enumerate(PARITY)})


def _entries(frequent, blocks: int):
    """Deals the leading n-grams of every set to blocks of columns; equal sets of one task are sent once."""
    def deal(batches) -> Iterator[pa.RecordBatch]:
        last, seen = frequent.value, set()
        for batch in text_slices(batches, size=ENTRY_BYTES):
            grams, owners, places = [], [], []
            for s in shingle_sets(*text_bytes(batch.column("text"))):
                if not len(s) or (name := set_name(s)) in seen:
                    continue
                seen.add(name)
                if len(last):
                    late = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s
                    s = np.concatenate([s[~late], s[late]])
                lead = len(s) - (PERCENT * len(s) + 99) // 100 + 1
                grams.append(s[:lead])
                owners.append(np.full(lead, name, np.int64))
                places.append(np.arange(lead, dtype=np.int32))
            if not grams:
                continue
            grams, owners, places = map(np.concatenate, (grams, owners, places))
            block = (grams >> np.uint64(32)) % np.uint64(blocks)
            order = np.argsort(block, kind="stable")
            cuts = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64)).tolist()
            parts = [(i, order[a:z]) for i, (a, z) in enumerate(zip(cuts, cuts[1:])) if z > a]
            yield pa.record_batch({
                "block": pa.array([i for i, _ in parts], pa.int32()),
                "grams": pa.array([grams[x].tobytes() for _, x in parts], pa.binary()),
                "owners": pa.array([owners[x].tobytes() for _, x in parts], pa.binary()),
                "places": pa.array([places[x].tobytes() for _, x in parts], pa.binary()),
            })
    return deal


def _shared_columns(batches) -> Iterator[pa.RecordBatch]:
    """The entries of a block of columns whose column holds at least two sets."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    join = lambda name, kind: np.frombuffer(b"".join(x for b in parts for x in b.column(name).to_pylist()), kind)
    grams, owners, places = join("grams", np.int64), join("owners", np.int64), join("places", np.int32)
    order = np.lexsort((owners, grams))
    grams, owners, places = grams[order], owners[order], places[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])  # a set may come from several tasks
    grams, owners, places = grams[new], owners[new], places[new]
    same = grams[1:] == grams[:-1]
    shared = np.zeros(len(grams), bool)
    shared[1:] |= same
    shared[:-1] |= same
    grams, owners, places = grams[shared], owners[shared], places[shared]
    for i in range(0, len(grams), 1 << 16):
        yield pa.record_batch({"gram": grams[i:i + (1 << 16)], "set_id": owners[i:i + (1 << 16)],
                               "place": places[i:i + (1 << 16)]})


@F.pandas_udf(IntegerType())
def _differing(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([differing_bits(x, y) for x, y in zip(a, b)], dtype="int32")


def _text_grams(batches) -> Iterator[pa.RecordBatch]:
    """The n-grams of the texts asked for; of rows with one doc_id, those with another text are left out."""
    for batch in text_slices(batches):
        sets = shingle_sets(*text_bytes(batch.column("text")))
        wanted = batch.column("set_id").to_pylist()
        keep = pa.array([len(s) > 0 and set_name(s) == w for s, w in zip(sets, wanted)], pa.bool_())
        yield pa.record_batch({
            **{c: batch.column(c) for c in ("a", "b", "doc_a", "doc_b")}, "set_id": batch.column("set_id"),
            "grams": pa.array([s.tobytes() for s in sets], pa.binary()),
        }).filter(keep)


@F.pandas_udf(BooleanType())
def _alike(a: pd.Series, b: pd.Series) -> pd.Series:
    def test(x: bytes, y: bytes) -> bool:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        shared = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * shared >= PERCENT * (len(x) + len(y) - shared)
    return pd.Series([test(x, y) for x, y in zip(a, b)], dtype="bool")


def _linked(pairs: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of set names that are alike, with the smallest doc_id of either (doc_a, doc_b)."""
    for side in "ab":
        pairs = pairs.join(sets.select(*(F.col(c).alias(c2) for c, c2 in (
            ("set_id", side), ("doc_id", f"doc_{side}"), ("n_shingles", f"n_{side}"), ("bits", f"bits_{side}")))), side)
    near = stored(pairs.where(7 * _differing("bits_a", "bits_b") <= F.col("n_a") + F.col("n_b"))
                  .select("a", "b", "doc_a", "doc_b"), "ngram_pairs")
    pair = ["a", "b", "doc_a", "doc_b"]
    asked = near.select(*pair, F.explode(F.array(
        F.struct(F.col("doc_a").alias("doc_id"), F.col("a").alias("set_id")),
        F.struct(F.col("doc_b").alias("doc_id"), F.col("b").alias("set_id")))).alias("x")).select(*pair, "x.*")
    texts = asked.hint("merge").join(documents, "doc_id").select(*pair, "set_id", "text")
    grams = texts.mapInArrow(_text_grams, "a long, b long, doc_a long, doc_b long, set_id long, grams binary")
    sides = grams.groupBy(*pair).agg(*(F.first(F.when(F.col("set_id") == F.col(s), F.col("grams")), True)
                                          .alias(f"grams_{s}") for s in "ab"))
    return sides.where(_alike("grams_a", "grams_b")).select(*pair)


def similar_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of documents (doc_id, text).

    component_id is the smallest doc_id that can be reached by links, each between texts whose sets of 5-word
    n-grams have 75 % or more in common. A text of fewer words is one n-gram. A null or empty text, or one of white
    space, has no n-grams and its own doc_id. Rows without a doc_id are linked with nothing and have none. Rows that
    share a doc_id are rows of their own and share a component only if their texts do. Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text")
    rows = stored(documents.mapInArrow(
        _profiles, "doc_id long, n_shingles long, set_id long, bits binary, frequent array<long>, "
        + ", ".join(f"{p} long" for p in PARITY)), "ngram_sets")
    frequent = (rows.select(F.explode("frequent").alias("gram")).groupBy("gram").count()
                .orderBy(F.desc("count"), "gram").limit(FREQUENT))
    last = spark.sparkContext.broadcast(np.sort(np.array([r[0] for r in frequent.collect()], np.int64).view(np.uint64)))
    known = rows.where("doc_id is not null and set_id is not null")
    sets = stored(known.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"),
                                              F.first("bits").alias("bits"), *(F.first(p).alias(p) for p in PARITY)), "ngram_classes")

    blocks = shuffle_partitions(spark)
    entries = documents.where("doc_id is not null").mapInArrow(
        _entries(last, blocks), "block int, grams binary, owners binary, places binary")
    shared = entries.repartition(blocks, "block").mapInArrow(_shared_columns, "gram long, set_id long, place int")
    before = F.lag("gram").over(Window.partitionBy("set_id").orderBy("place"))  # a window holds one text's n-grams
    shared = stored(shared.join(sets.select("set_id", F.col("n_shingles").alias("n")), "set_id")
                    .withColumn("before", before), "ngram_columns")

    def enough(x: str, y: str):
        """Whether two sets can still share enough from the places of a common n-gram on."""
        rest = F.least(F.col(f"{x}.n") - F.col(f"{x}.place"), F.col(f"{y}.n") - F.col(f"{y}.place"))
        return 7 * rest >= 3 * (F.col(f"{x}.n") + F.col(f"{y}.n"))

    # a column's pivot is the set that has it first, so that the most others can be alike
    pivots = shared.groupBy("gram").agg(F.min(F.struct("place", "set_id", "n")).alias("p")).select("gram", "p.*")
    pairs = (shared.alias("x").join(pivots.alias("y"), "gram").where((F.col("x.set_id") != F.col("y.set_id")) & enough("x", "y"))
             .select(F.greatest("x.set_id", "y.set_id").alias("a"), F.least("x.set_id", "y.set_id").alias("b")).distinct())
    links = stored(_linked(pairs, sets, documents), "ngram_links")

    labels = stored(connected(links.select("a", "b")).withColumnRenamed("node", "set_id"), "ngram_labels")
    columns = shared.join(sets.select("set_id", *PARITY), "set_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    mixed = columns.groupBy("gram").agg(F.min("label").alias("l"), F.max("label").alias("m")).where("l <> m").select("gram")
    columns = stored(columns.join(mixed, "gram"), "ngram_columns")
    # sets that share the n-gram before, too, have met there
    first = ~F.col("x.before").eqNullSafe(F.col("y.before")) | F.col("x.before").isNull()
    differ = sum((F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITY), F.lit(0))
    pairs = (columns.alias("x").join(columns.alias("y"), "gram")
             .where((F.col("x.set_id") > F.col("y.set_id")) & (F.col("x.label") != F.col("y.label")) & first & enough("x", "y")
                    & (7 * differ <= F.col("x.n") + F.col("y.n")))
             .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct())
    more = stored(_linked(pairs, sets, documents), "ngram_links")

    # a set's smallest doc_id comes first in its node, so a component's label begins with the result
    node = lambda side: F.struct(F.col(f"doc_{side}").alias("doc_id"), F.col(side).alias("set_id")).alias(side)
    labels = connected(links.unionByName(more).select(node("a"), node("b")))
    labels = labels.select("node.set_id", F.col("label.doc_id").alias("component_id"))
    named = sets.select("set_id", "doc_id").join(labels, "set_id", "left").select(
        "set_id", F.coalesce("component_id", "doc_id").alias("component_id"))
    return (rows.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One row of each component of copies and near copies, with all its columns.

    Every row is compared, also those that share a doc_id or have none. The row with the smallest doc_id stays, one
    without a doc_id only if no other has one; ties are decided by a hash. Of rows with equal doc_id and text one stays.
    """
    row = F.xxhash64("doc_id", "text")
    ids = documents.select(row.alias("row"), "doc_id").groupBy("row").agg(F.first("doc_id").alias("own"), F.count("*").alias("rows"))
    found = similar_documents(documents.select(row.alias("doc_id"), "text")).groupBy(F.col("doc_id").alias("row"))
    rows = stored(found.agg(F.first("component_id").alias("component")).join(ids, "row"), "ngram_rows")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("own").isNull(), "own", "row")).alias("least")).select("least.row")
    gone = stored(rows.join(first, "row", "left_anti").select("row"), "ngram_decisions")
    several = rows.where("rows > 1").join(gone, "row", "left_anti").select("row")
    kept = documents.join(gone, row == gone["row"], "left_anti")
    once = kept.join(several, row == several["row"], "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(several, row == several["row"], "left_anti").unionByName(once)


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return similar_documents(read(spark, folder, "documents"))
