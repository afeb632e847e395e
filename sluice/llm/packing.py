"""Packing of tokenised texts into training sequences of several lengths, without padding.

Texts are routed to tiers of context lengths (128 to 2048 tokens): a text goes to the shortest tier that holds it, and
what exceeds the longest is cut to full sequences first. Each tier is packed from its longest texts down; gaps in long
sequences are filled with whole texts of shorter tiers, the largest that fit, and at last with the begin of one.
What is left at a task's end becomes sequences of exactly a power of two, so nothing is ever padded. Sequences are
numbered in step groups of nearly equal token counts.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from threading import Timer
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sluice.llm.tables import read
from sluice.llm.words import hash_words, text_bytes, text_slices

LENGTH = 2048
TIERS = (128, 256, 512, 1024, 2048)
END = 1
STEP_TOKENS = 64 * LENGTH
CACHED_WORDS = 1_000_000  # about 50 MB
LOT = 2_000  # words
TOKENISED_BYTES = 1 << 20  # of texts at once
IDLE_SECONDS = 5.0
COLUMNS = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
           "tier int, step_group long")


def _ends_in_letter(word: str) -> bool:
    """Whether the vocabulary sees a letter at the end; it splits some letters into a letter and a mark."""
    return word[-1].isascii() or normalize("NFC", word[-1]).lower()[-1].isalpha()


class Strings:
    """Many short arrays behind each other in one, without an object for each."""

    def __init__(self, kind):
        self.data, self.ends = np.empty(0, kind), np.zeros(1, np.int64)

    def add(self, data: np.ndarray, ends: np.ndarray) -> None:
        self.ends = np.append(self.ends, ends + len(self.data))
        self.data = np.append(self.data, data)

    def places(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in `data` the numbered arrays' items lie, and where each array ends among these places."""
        starts, sizes = self.ends[numbers], self.ends[numbers + 1] - self.ends[numbers]
        ends = np.cumsum(sizes)
        return np.repeat(starts - ends + sizes, sizes) + np.arange(sizes.sum()), ends


class WordTokens:
    """The ids of words, which are tokenised when first met.

    The vocabulary drops white space and never joins what it separates, so a text's ids are those of its words. New
    words of letters alone are tokenised together: their last ids are marked in the vocabulary.

    Words are found by their hashes and then compared. All are held in a few arrays, since Python strings would take
    several times the memory in each worker.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core, and threads keep memory
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        names = self.tokenizer.get_vocab()
        self.last = np.zeros(max(names.values()) + 1, bool)
        self.last[[i for name, i in names.items() if name.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        self.words, self.tokens = Strings(np.uint8), Strings("<u4")
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int32)  # by hash

    def __len__(self) -> int:
        return len(self.numbers)

    def find(self, words: pa.Array) -> np.ndarray:
        """The words' numbers, -1 for new ones."""
        data, offsets = text_bytes(words)
        hashes, sizes = hash_words(data, offsets[:-1], offsets[1:]), np.diff(offsets)
        found, at, open_ = np.full(len(words), -1), np.searchsorted(self.hashes, hashes), np.arange(len(words))
        while True:  # once, unless different words have one hash
            open_ = open_[at[open_] < len(self)]
            open_ = open_[self.hashes[at[open_]] == hashes[open_]]
            if not len(open_):
                return found
            numbers = self.numbers[at[open_]]
            same = np.diff(self.words.ends)[numbers] == sizes[open_]
            places, ends = self.words.places(numbers[same])
            begins = np.append(0, ends)[:-1]
            own = np.repeat(offsets[open_[same]] - begins, ends - begins) + np.arange(len(places))
            differing = np.append(0, np.cumsum(self.words.data[places] != data[own]))
            same[same] = differing[ends] == differing[begins]
            found[open_[same]] = numbers[same]
            open_ = open_[~same]
            at[open_] += 1

    def _add(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        data, offsets = text_bytes(pa.array(words, pa.string()))
        hashes = hash_words(data, offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        at = np.searchsorted(self.hashes, hashes[order])
        self.numbers = np.insert(self.numbers, at, len(self) + order)
        self.hashes = np.insert(self.hashes, at, hashes[order])
        self.words.add(data, offsets[1:])
        self.tokens.add(ids, ends)

    def _letters(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words of letters alone, and how many each has."""
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids, "<u4")
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(words):  # the vocabulary's letters aren't Python's
            return self._others(words)
        return ids, np.diff(ends, prepend=0)

    def _others(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([*chain.from_iterable(ids)], "<u4"), np.array([*map(len, ids)], np.int64)

    def _learn(self, words: list[str]) -> None:
        """Tokenises words in small lots, since the tokenizer takes about 1 kB for each."""
        words.sort(key=str.isalpha)
        others = len(words) - sum(map(str.isalpha, words))
        found = [tokenize(words[at:min(at + LOT, end)]) for tokenize, start, end in (
            (self._others, 0, others), (self._letters, others, len(words))) for at in range(start, end, LOT)]
        if found:
            ids, sizes = map(np.concatenate, zip(*found))
            self._add(words, ids, np.cumsum(sizes))

    def learn(self, words: pa.Array) -> np.ndarray:
        """The numbers of different words."""
        found = self.find(words)
        if len(self) + np.count_nonzero(found < 0) > CACHED_WORDS:
            self.clear()
            found[:] = -1
        new = words.filter(pa.array(found < 0)).to_pylist()
        if not new:
            return found
        # a stop or comma right behind a letter is a token of its own
        marked = [w for w in new if w[-1:] in (".", ",") and w[:-1].isalpha() and _ends_in_letter(w[:-1])]
        parts = pa.array({w[:-1] for w in marked}.union(new, (".", ",")).difference(marked), pa.string())
        self._learn(parts.filter(pa.array(self.find(parts) < 0)).to_pylist())
        if marked:
            pairs = self.find(pa.array([part for w in marked for part in (w[:-1], w[-1])], pa.string()))
            places, ends = self.tokens.places(pairs)
            self._add(marked, self.tokens.data[places], ends[1::2])
        return self.find(words)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """Each text's ids with END behind them. Only new words become Python strings."""
        data, offsets = text_bytes(texts)
        blank = (data == 0x20) | (data == 0x0A)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:] = blank
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        kept = np.append(0, np.cumsum(~blank, dtype=np.int32))[cuts].astype(np.int32)  # blanks go
        words = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(kept), pa.py_buffer(data[~blank])).dictionary_encode()
        order = self.learn(words.dictionary)[words.indices.to_numpy()]
        places, ends = self.tokens.places(order)
        # a text's first id follows all ids and ENDs of the texts before it
        rows = np.append(0, ends)[np.searchsorted(cuts, offsets)]
        found = np.insert(self.tokens.data[places], rows[1:], END)
        rows = (rows + np.arange(len(rows))).tolist()
        return [found[a:z].copy() for a, z in zip(rows, rows[1:])]  # copies, since some wait for long


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One for each Python worker, which serves many tasks."""
    return WordTokens(path)


_idle: list[Timer] = []


@contextmanager
def known_words(path: str) -> Iterator[WordTokens]:
    """The words that this Python worker has met; forgotten once it has packed nothing for a while.

    Workers outlive a job, and what they hold is missing to the jobs that they serve next.
    """
    while _idle:
        _idle.pop().cancel()
    try:
        yield word_tokens(path)
    finally:
        timer = Timer(IDLE_SECONDS, word_tokens.cache_clear)
        timer.daemon = True
        timer.start()
        _idle.append(timer)


class Packer:
    """Packs pieces (tokens, key) of at most LENGTH tokens; `key` says where a piece comes from."""

    def __init__(self):
        self.tiers: list[list[tuple[int, int]]] = [[] for _ in TIERS]  # (length, piece), sorted
        self.pieces: dict[int, tuple] = {}
        self.count = 0

    def add(self, row, start: int, length: int) -> None:
        tier = next(i for i, most in enumerate(TIERS) if length <= most)
        self.count += 1
        self.pieces[self.count] = (row, start)
        insort(self.tiers[tier], (length, self.count))

    def tokens(self) -> int:
        return sum(length for tier in self.tiers for length, _ in tier)

    def _take(self, tier: int, most: int) -> tuple | None:
        """The longest piece of at most `most` tokens from this tier or a shorter one."""
        for pieces in self.tiers[tier::-1]:
            if at := bisect_right(pieces, (most, self.count)):
                length, piece = pieces.pop(at - 1)
                return (*self.pieces.pop(piece), length)
        return None

    def _cut(self, room: int) -> tuple:
        """The first `room` tokens of the shortest piece there is; all others are too long for the gap as well."""
        length, piece = next(pieces for pieces in self.tiers if pieces).pop(0)
        row, start = self.pieces.pop(piece)
        self.add(row, start + room, length - room)
        return row, start, room

    def sequence(self, size: int) -> list[tuple]:
        """(row, start, length) of pieces that fill `size` tokens exactly; there must be as many."""
        found, room = [], size
        while room:
            piece = self._take(len(TIERS) - 1, room) or self._cut(room)
            found.append(piece)
            room -= piece[2]
        return found

    def drain(self, last: bool) -> Iterator[tuple[int, list[tuple]]]:
        """(size, pieces) of the sequences that can be filled; at last also of shorter powers of two."""
        left = self.tokens()
        for tier in reversed(range(len(TIERS))):
            size = TIERS[tier]
            # a tier's own texts open its sequences; a shorter tier's fill the gaps
            while left >= size and self.tiers[tier]:
                yield size, self.sequence(size)
                left -= size
        while last and left:
            size = min(LENGTH, 1 << (left.bit_length() - 1))
            yield size, self.sequence(size)
            left -= size


def _packed(vocabulary: str):
    def pack(batches) -> Iterator[pa.RecordBatch]:
        packer = Packer()
        first = TaskContext.get().partitionId() << 33
        sequence = tokens = 0

        def rows(last: bool) -> Iterator[tuple]:
            nonlocal sequence, tokens
            for size, pieces in packer.drain(last):
                at = 0
                for (doc_id, ids), start, length in pieces:
                    yield (doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids), first + sequence, at,
                           size, first + tokens // STEP_TOKENS)
                    at += length
                sequence += 1
                tokens += size

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            schema = pa.schema([(n, {"long": pa.int64(), "int": pa.int32()}[k]) for n, k in map(str.split, COLUMNS.split(", "))])
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*found), schema)], schema=schema)

        with known_words(vocabulary) as words:
            for batch in text_slices(batches):
                for part in text_slices([batch], size=TOKENISED_BYTES):
                    for doc_id, ids in zip(part.column("doc_id").to_pylist(), words.ids(part.column("text"))):
                        for start in range(0, len(ids), LENGTH):
                            packer.add((doc_id, ids), start, min(LENGTH, len(ids) - start))
                if found := list(rows(False)):
                    yield batch_of(found)
        if found := list(rows(True)):
            yield batch_of(found)
    return pack


def pack_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """One row for each piece of a document and its place in a sequence of at most 2048 tokens.

    A document is its ids by the tokenizer file `vocabulary`, with id 1 behind them; null or empty text is that id
    alone. `start` is the number of the document's ids before the piece, `ids_crc32` the checksum of the piece's ids as
    little-endian 32-bit numbers. Sequences have a power of two of tokens and no padding. Repeated rows are documents
    of their own; a missing doc_id stays missing. Other columns are ignored.

    Every task packs what it reads, so nothing is shuffled, and a task that runs again packs alike.
    """
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(_packed(vocabulary), COLUMNS)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed for training with the vocabulary in TOKENIZER_DIR."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read(spark, folder, "documents"), vocabulary)
