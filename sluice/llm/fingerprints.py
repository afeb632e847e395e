"""Document fingerprints from prefix polynomial hashes.

The sums of byte * BASE ** position before every position of a text, modulo 2 ** 64, give the hash of any span by
one subtraction and one multiplication. So two spans are compared in constant time, the longest common extension of
two places is found by binary search, and all spans of one length are hashed at once. A fingerprint keeps, for each of
128 sections of the hash range, one byte of the first span hash found there; of two texts, the sections that
agree tell how many spans they share. These hashes detect chance differences; they don't withstand an adversary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from sluice.llm.tables import read
from sluice.llm.words import BASE, BASE_INVERSE, mix, powers, prefix_sums, text_slices
from sluice.session import shuffle_partitions

SPAN = 16
SECTIONS = 128
EDGES = np.arange(SECTIONS, dtype=np.uint64) << np.uint64(57)


class PrefixHashes:
    """The prefix hashes of one byte string."""

    def __init__(self, data: bytes, sums: np.ndarray | None = None):
        self.data = data
        self.sums = prefix_sums(np.frombuffer(data, np.uint8)) if sums is None else sums

    def span(self, start: int, end: int) -> int:
        """The hash of data[start:end]; equal spans have equal hashes wherever they stand."""
        unit = int(powers(BASE_INVERSE, len(self.sums))[start])
        return (int(self.sums[end]) - int(self.sums[start])) * unit % (1 << 64)

    def common_extension(self, start: int, other: PrefixHashes, at: int) -> int:
        """For how many bytes data[start:] and other.data[at:] agree."""
        low, high = 0, min(len(self.data) - start, len(other.data) - at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.span(start, start + middle) == other.span(at, at + middle):
                low = middle
            else:
                high = middle - 1
        return low

    def replaced_from(self, cut: int, tail: bytes) -> PrefixHashes:
        """The hashes of data[:cut] + tail; those of the first part are kept."""
        values = np.frombuffer(tail, np.uint8).astype(np.uint64) + np.uint64(1)
        more = np.cumsum(values * powers(BASE, cut + len(tail))[cut:]) + self.sums[cut]
        return PrefixHashes(self.data[:cut] + tail, np.concatenate([self.sums[:cut + 1], more]))

    def fingerprint(self) -> str:
        """256 hexadecimal digits; all zero for an empty text. A text shorter than a span is one span."""
        size = min(SPAN, len(self.data))
        if not size:
            return "00" * SECTIONS
        count = len(self.data) - size + 1
        hashes = np.sort(mix((self.sums[size:] - self.sums[:count]) * powers(BASE_INVERSE, count)))
        first = np.searchsorted(hashes, EDGES)
        first[first == count] = 0  # an empty section takes the next one's
        return mix(hashes[first]).astype(np.uint8).tobytes().hex()


def likeness(a: str, b: str) -> float:
    """About the share of two texts' spans that both have, from 0 to 1, by their fingerprints."""
    if a == b:
        return 1.0
    same = np.frombuffer(bytes.fromhex(a), np.uint8) == np.frombuffer(bytes.fromhex(b), np.uint8)
    jaccard = max(0.0, (same.mean() - 1 / 256) / (1 - 1 / 256))  # one in 256 agrees by chance
    return float(2 * jaccard / (1 + jaccard))


COLUMNS = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
           "near_edited double, near_next double, same_bytes long")


def _compared(batches) -> Iterator[pa.RecordBatch]:
    """Compares every row but the last with the one after it; the rows come in order."""
    before = None
    for batch in text_slices(batches):
        rows = []
        for doc_id, text, head in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "head"))):
            hashes = PrefixHashes(text.encode())
            now = (doc_id, text, hashes, hashes.fingerprint())
            if before:
                rows.append(_edited(*before, text, now[3]))
            before = None if head else now
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [c.split()[0] for c in COLUMNS.split(", ")])


def _edited(doc_id, text: str, hashes: PrefixHashes, own: str, following: str, next_own: str) -> tuple:
    n = len(text)
    kept = text[:n - n // 4]
    edited = hashes.replaced_from(len(kept.encode()), following[:n // 4].encode())
    print_ = edited.fingerprint()
    return (doc_id, n, hashlib.sha256(edited.data).hexdigest(), own, print_, likeness(own, print_),
            likeness(own, next_own), hashes.common_extension(0, edited, 0))


def _bounds_up_to(bounds: list[int]) -> Column:
    """How many of the sorted bounds are at or below the row's doc_id."""
    known = np.unique(np.array(bounds, np.int64))

    @F.pandas_udf(IntegerType())
    def count(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(known, doc_id.to_numpy(np.int64), "right"), dtype="int32")

    return count(F.coalesce("doc_id", F.lit(0)))  # with a null among them, pandas would make the ids doubles


def compare_with_next(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text, of the text with its last quarter replaced, and how alike they are.

    The last floor(n / 4) code points are replaced by as many of the next text's first ones (or all that it has). The
    next text is that of the next row by doc_id, ties by text, missing doc_ids first; after the last row comes the
    first, and a single row follows itself. Null is an empty text. Equal texts have equal fingerprints and likeness 1.
    `same_bytes` is how far text and edited text agree from the start. Other columns are ignored.

    Rows are dealt by ranges of doc_id; each range also gets the first row of the next one.
    """
    parts = shuffle_partitions(documents.sparkSession)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    shares = [i / parts for i in range(parts)]
    found = rows.agg(F.percentile_approx("doc_id", shares, 100 * parts).alias("q"),
                     F.count(F.when(F.col("doc_id").isNull(), 1)).alias("missing")).first()
    # quantiles are computed as doubles, which don't hold every id; a range begins at the least id that is in it
    ranges = rows.where("doc_id is not null").groupBy(_bounds_up_to(found["q"] or [])).agg(F.min("doc_id").alias("least"))
    known = sorted(r["least"] for r in ranges.collect())
    missing = int(found["missing"] > 0 or not known)
    bounds = len(known) + missing
    part = F.when(F.col("doc_id").isNull(), 0).otherwise(_bounds_up_to(known) - 1 + missing)

    first = rows.where(F.col("doc_id").isin(known) | F.col("doc_id").isNull())
    heads = first.groupBy("doc_id").agg(F.min("text").alias("text"))
    dealt = rows.withColumns({"part": part, "head": F.lit(False)}).unionByName(
        heads.withColumns({"part": F.pmod(part - 1, F.lit(bounds)), "head": F.lit(True)}))
    return (dealt.repartitionById(bounds, "part").sortWithinPartitions("head", "doc_id", "text")
            .mapInArrow(_compared, COLUMNS))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, next to that of an edited copy."""
    return compare_with_next(read(spark, folder, "documents"))
