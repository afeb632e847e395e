"""Language identification of whole texts and of the passages in them.

A word's first letter lies in some range of scripts, which leaves only the languages written with it. For these, the word
has a score: the mean log chance of its letter trigrams in the language's training texts. A Viterbi pass over the
words then labels each with a language, at a penalty for every switch, so that single odd words don't break a passage.
The text's language is the one that labels most of its letters.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from unicodedata import name, normalize

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.llm.words import LOWER, byte_table, find_words, text_bytes, text_slices, words_before

# Texts of each language that the model is fitted on, about.
TRAINING_TEXTS = 2000
# First and last code point of ranges that languages share or don't.
SCRIPTS = {
    "Latin": (0xC0, 0x24F), "Greek": (0x370, 0x3FF), "Cyrillic": (0x400, 0x52F), "Hebrew": (0x5C0, 0x5FF),
    "Arabic": (0x600, 0x6FF), "South Asian": (0x900, 0xFFF), "Kana": (0x3000, 0x3FFF), "Han": (0x4000, 0x9FFF),
    "Hangul": (0xA000, 0xD7FF),
}
FEATURES = 1 << 16
SWITCH = 12.0
ABSENT = -20.0  # score of a language that isn't written in the word's script
SEGMENT = 512  # words of a text that are labelled one after the other; its segments are labelled side by side
LETTERS = byte_table(lambda b: b >= 0x80 or chr(b).isalpha())


def _script_table() -> np.ndarray:
    """A script's number for the first byte of a letter; ASCII letters are Latin."""
    table = np.zeros(256, np.uint8)
    for i, (first, last) in enumerate(SCRIPTS.values()):
        table[chr(first).encode()[0]:chr(last).encode()[0] + 1] = i
    return table


SCRIPT = _script_table()


@lru_cache(maxsize=1)
def letter_scripts() -> np.ndarray:
    """A number for the script of each code point, after the first word of its name; 0 for all that isn't a letter.

    SCRIPT is coarser, since it has to choose among learned languages only.
    """
    numbers: dict[str, int] = {}
    table = np.zeros(sys.maxunicode + 1, np.uint16)
    for code in range(len(table)):
        if chr(code).isalpha():
            plain = normalize("NFKC", chr(code))[0]
            table[code] = numbers.setdefault(name(plain, "").split(" ")[0], len(numbers) + 1)
    return table


def scripts_of(data: np.ndarray) -> np.ndarray:
    """The script number of every code point in UTF-8 bytes."""
    return letter_scripts()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")]


def trigrams(data: np.ndarray) -> np.ndarray:
    """A feature number for the three bytes around each place, in lower case; all that isn't a letter is alike."""
    folded = np.where(LETTERS[data], LOWER[data], 0x20).astype(np.uint32)
    around = np.pad(folded, 1, constant_values=0x20)
    return ((around[:-2] * np.uint32(0x9E3779B1) ^ around[1:-1] * np.uint32(0x85EBCA77) ^ around[2:] * np.uint32(0xC2B2AE3D))
            * np.uint32(0x27D4EB2F)) >> np.uint32(16)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    chances: np.ndarray  # log chance by feature and language
    scripts: np.ndarray  # whether a language is written in a script, by script and language
    written: np.ndarray  # whether any language is written in a script, by its number in letter_scripts

    def word_scores(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A score for each word and language; a longer word counts more, as the root of its length."""
        scores = np.empty((len(starts), len(self.languages)), np.float32)
        block = max(1, (1 << 22) // (4 * len(self.languages)))
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + block, "right")))
            low, high = starts[at], ends[to - 1]
            before, behind = int(low > 0), int(high < len(data))
            found = trigrams(data[low - before:high + behind])[before:before + high - low]
            cuts = np.column_stack([starts[at:to], ends[at:to]]).ravel() - low
            sums = np.add.reduceat(np.vstack([self.chances[found], np.zeros((1, len(self.languages)), np.float32)]), cuts)[::2]
            scores[at:to] = sums / np.sqrt(ends[at:to] - starts[at:to])[:, None]
            at = to
        return np.where(self.scripts[SCRIPT[data[starts]]], scores, np.float32(ABSENT) + scores.min(axis=1, keepdims=True))


class Segments:
    """Stretches of words whose steps are taken side by side, the longest first."""

    def __init__(self, begins: np.ndarray, sizes: np.ndarray):
        self.order = np.argsort(-sizes, kind="stable")
        self.begins, sizes = begins[self.order], sizes[self.order]
        longest = int(sizes[0]) if len(sizes) else 0
        self.live = np.searchsorted(-sizes, -np.arange(longest), "left").tolist()  # segments with more words than the step's number

    def forward(self, scores: np.ndarray, switch: float, best: np.ndarray, came: np.ndarray | None = None) -> np.ndarray:
        """Scores by language behind each segment, from those before it; `came` takes each word's language before."""
        best = best[self.order]
        own = np.arange(scores.shape[1], dtype=np.uint8)
        for step, count in enumerate(self.live):
            now, score = best[:count], scores[self.begins[:count] + step]
            most = now.max(axis=-1, keepdims=True) - switch
            if came is not None:
                came[self.begins[:count] + step] = np.where(now >= most, own, now.argmax(axis=1)[:, None])
            best[:count] = np.maximum(now, most) + (score if now.ndim == 2 else score[:, None])
        found = np.empty_like(best)
        found[self.order] = best
        return found

    def backward(self, came: np.ndarray, label: np.ndarray, labels: np.ndarray | None = None) -> np.ndarray:
        """The language before each segment, from that of its last word; `labels` takes all on the way."""
        label = label[self.order]
        for step in range(len(self.live) - 1, -1, -1):
            now, at = label[:self.live[step]], self.begins[:self.live[step]] + step
            if labels is not None:
                labels[at] = now
            label[:self.live[step]] = came[at, now] if now.ndim == 1 else np.take_along_axis(came[at], now, 1)
        found = np.empty_like(label)
        found[self.order] = label
        return found


def viterbi(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH, segment: int = SEGMENT) -> np.ndarray:
    """The best language of each word; `first` are the bounds of the texts, each of which is labelled as a whole.

    Long texts are cut into segments that are worked on side by side. What a segment makes of each language before it is
    found first; chained, this gives the true scores at each cut. In the same way the labels are traced back.
    """
    count, labels = scores.shape[1], np.zeros(len(scores), np.int64)
    texts = first[:-1][np.diff(first) > 0]
    cuts = np.unique(np.concatenate([texts, [len(scores)], *(np.arange(a, z, segment) for a, z in zip(first, first[1:]) if z - a > segment)]))
    begins, sizes = cuts[:-1].astype(np.int64), np.diff(cuts)
    if not len(begins):
        return labels
    number = np.arange(len(begins)) - np.repeat(np.searchsorted(begins, texts), np.diff(np.append(np.searchsorted(begins, texts), len(begins))))
    later = np.flatnonzero(number)  # segments that go on a text
    rounds = [later[number[later] == k] for k in range(1, number.max() + 1)]
    before = np.zeros((len(begins), count), np.float32)
    if len(later):
        start = np.full((len(later), count, count), -np.inf, np.float32)
        start[:, np.arange(count), np.arange(count)] = 0
        through = np.empty((len(begins), count, count), np.float32)
        through[later - 1] = Segments(begins[later - 1], sizes[later - 1]).forward(scores, switch, start)
        for at in rounds:
            reached = (before[at - 1][:, :, None] + through[at - 1]).max(axis=1)
            before[at] = reached - reached.max(axis=1, keepdims=True)
    came = np.empty(scores.shape, np.uint8)
    every = Segments(begins, sizes)
    last = every.forward(scores, switch, before, came).argmax(axis=1)
    if len(later):
        back = np.empty((len(begins), count), np.int64)
        back[later] = Segments(begins[later], sizes[later]).backward(came, np.tile(np.arange(count), (len(later), 1)))
        for at in reversed(rounds):
            last[at - 1] = back[at, last[at]]
    every.backward(came, last, labels)
    return labels


def _counts(batches) -> Iterator[pa.RecordBatch]:
    """Trigram and script counts of each language in the task's texts."""
    found: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    numbers = int(letter_scripts().max()) + 1
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        for lang, low, high in zip(batch.column("lang").to_pylist(), offsets.tolist(), offsets[1:].tolist()):
            text = data[low:high]
            letters = LETTERS[text]
            starts = letters & ~np.append(False, letters[:-1])[:len(letters)]
            grams, scripts, signs = found.setdefault(lang, tuple(np.zeros(n, np.int64) for n in (FEATURES, len(SCRIPTS), numbers)))
            np.add.at(grams, trigrams(text)[letters], 1)
            np.add.at(scripts, SCRIPT[text[starts]], 1)
            signs += np.bincount(scripts_of(text), minlength=numbers)
    if found:
        columns = zip(("grams", "scripts", "signs"), zip(*found.values()))
        yield pa.record_batch({"lang": pa.array(found)} | {c: pa.array([n.tobytes() for n in counts], pa.binary()) for c, counts in columns})


def fit_languages(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model of the languages in labelled texts (text, lang), from about `texts` different ones of each, chosen by a hash."""
    labelled = labelled.select("text", "lang").dropna()
    different = labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("different"))
    shares = {r["lang"]: texts / r["different"] for r in different.collect()}
    if not shares:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32), np.zeros((len(SCRIPTS), 0), bool),
                             np.zeros(int(letter_scripts().max()) + 1, bool))
    share = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share * (1 << 20)).distinct().repartition(8)
    total: dict[str, list[np.ndarray]] = {}
    for lang, *counts in chosen.mapInArrow(_counts, "lang string, grams binary, scripts binary, signs binary").collect():
        parts = [np.frombuffer(c, np.int64) for c in counts]
        total[lang] = [a + b for a, b in zip(total[lang], parts)] if lang in total else parts
    languages = sorted(total)
    grams = np.column_stack([total[lang][0] for lang in languages]) + 0.5
    scripts = np.column_stack([total[lang][1] for lang in languages])
    letters = np.column_stack([total[lang][2] for lang in languages])
    letters[0] = 0
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts >= 0.01 * scripts.sum(axis=0),
                         (letters > 0.01 * letters.sum(axis=0)).any(axis=1))


def _labelled(model: LanguageModel, batches) -> Iterator[tuple]:
    """For each slice: the batch, its bytes and offsets, word bounds, each row's first word, and the words' labels."""
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, ends, _ = find_words(data, offsets, LETTERS)
        first = words_before(starts, offsets)
        labels = viterbi(model.word_scores(data, starts, ends), first) if model.languages and len(starts) else np.zeros(len(starts), np.int64)
        yield batch, data, offsets, starts, ends, first, labels


def _languages(model: LanguageModel, batch, data, offsets, starts, ends, first, labels) -> tuple[list[str], np.ndarray]:
    """Each row's language and the share of its letters that it labels."""
    count = max(1, len(model.languages))
    row = np.repeat(np.arange(len(batch)), np.diff(first))
    letters = np.bincount(row * count + labels, ends - starts, len(batch) * count).reshape(-1, count)
    best, total = letters.argmax(axis=1), letters.sum(axis=1)
    share = letters.max(axis=1) / np.maximum(total, 1)
    ascii_letters = np.append(np.int32(0), np.cumsum((data < 0x80) & LETTERS[data], dtype=np.int32))[offsets]
    names = []
    for i, (some, plain) in enumerate(zip(total > 0, np.diff(ascii_letters) > 0)):
        # beyond ASCII there are signs, too
        known = some and model.languages and (plain or any(map(str.isalpha, data[offsets[i]:offsets[i + 1]].tobytes().decode())))
        names.append(model.languages[best[i]] if known else "und")
        share[i] *= bool(known)
    return names, share


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def text_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, spans) for every row of documents (doc_id, text).

    `score` is the share of the letters in words of that language. `spans` are the text's passages by language, in code
    points, the end exclusive. A null text, or one without letters, is `und` with score 0 and no spans, and so is every
    text if the model knows no language. Repeated rows are rows of their own. Other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def label(batches) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch, data, offsets, starts, ends, first, labels in _labelled(model, batches):
            names, share = _languages(model, batch, data, offsets, starts, ends, first, labels)
            chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
            new = np.append(True, labels[1:] != labels[:-1])[:len(labels)]
            new[first[:-1][np.diff(first) > 0]] = True
            begin = np.flatnonzero(new)
            end = np.append(begin[1:], len(labels)) - 1
            home = np.searchsorted(first, begin, "right") - 1
            base = chars[offsets[home]]
            spans = [[] for _ in names]
            for r, lang, a, z in zip(home.tolist(), labels[begin].tolist(), (chars[starts[begin]] - base).tolist(), (chars[ends[end]] - base).tolist()):
                if names[r] != "und":
                    spans[r].append({"lang": model.languages[lang], "start": a, "end": z})
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "lang_pred": names, "score": share, "spans": pa.array(spans, SPANS)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        label, "doc_id long, lang_pred string, score double, spans array<struct<lang:string,start:long,end:long>>")


def _readable(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether at least half of each row's letters are of scripts that the model's languages are written in."""
    scripts = scripts_of(data)
    places = np.append(0, np.cumsum((data & 0xC0) != 0x80))[offsets]
    letters, known = (np.diff(np.append(0, np.cumsum(x))[places]) for x in (scripts > 0, model.written[scripts]))
    return 2 * known >= letters


def with_language(documents: DataFrame, model: LanguageModel, least: float = 0.0) -> DataFrame:
    """The rows in a known language, with all their columns; at least that share of a row's letters must be in it.

    Every text with letters is labelled with the likeliest known language. So rows also go if most of their letters are
    of scripts that no known language is written in.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches) -> Iterator[pa.RecordBatch]:
        for parts in _labelled(shared.value, batches):
            names, share = _languages(shared.value, *parts)
            readable = _readable(shared.value, *parts[1:3])
            yield parts[0].filter(pa.array([n != "und" and s >= least and r for n, s, r in zip(names, share, readable.tolist())], pa.bool_()))
    return documents.mapInArrow(keep, documents.schema)


def held_out() -> Column:
    """Whether a document is kept from training, to measure the model on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a model of the documents that aren't held out."""
    documents = read(spark, folder, "documents")
    model = fit_languages(documents.where("doc_id is not null").where(~held_out()))
    return text_languages(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
