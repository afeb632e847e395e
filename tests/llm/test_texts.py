"""Word hashing, fingerprints, packing, languages and preference records."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from sluice.llm.fingerprints import PrefixHashes, compare_with_next
from sluice.llm.languages import fit_languages, text_languages, viterbi, with_language
from sluice.llm.packing import WordTokens, pack_documents
from sluice.llm.preferences import preference_records
from sluice.llm.words import SPACED, find_words, hash_words


@given(st.lists(st.text(alphabet="aB é\n", max_size=9), max_size=6))
def test_words_end_at_rows_and_equal_words_have_equal_hashes(texts):
    rows = [t.encode() for t in texts]
    offsets = np.cumsum([0, *map(len, rows)])
    data = np.frombuffer(b"".join(rows), np.uint8)
    starts, ends, hashes = find_words(data, offsets, SPACED)
    found = [data[a:z].tobytes().lower() for a, z in zip(starts, ends)]
    expected = [w.lower() for row in rows for w in re.findall(rb"[^\x20\x09-\x0D]+", row)]
    assert found == expected and len(set(zip(found, hashes.tolist()))) == len(set(found)) == len(set(hashes.tolist()))


@given(st.text(alphabet="ab", max_size=40), st.text(alphabet="ab", max_size=40), st.integers(0, 40), st.integers(0, 40))
def test_extensions_by_binary_search(a, b, i, j):
    i, j = min(i, len(a)), min(j, len(b))
    expected = len(os.path.commonprefix([a[i:], b[j:]]))
    assert PrefixHashes(a.encode()).common_extension(i, PrefixHashes(b.encode()), j) == expected
    assert PrefixHashes(a.encode()).replaced_from(i, b.encode()).fingerprint() == PrefixHashes((a[:i] + b).encode()).fingerprint()


def test_fingerprints_of_edited_texts(documents, empty):
    rows = sorted(((r.doc_id, r.text or "") for r in documents.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    expected = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    got = compare_with_next(documents).collect()
    assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.n_chars, r.edited_sha256)) for r in got)
    long = [r for r in got if r.n_chars > 300 and r.doc_id is not None and r.doc_id < 40]
    assert all(0.5 < r.near_edited < 0.95 for r in long) and np.mean([r.near_next for r in long]) < 0.15
    assert len({r.fingerprint for r in got if r.n_chars == 0}) == 1
    assert compare_with_next(empty).count() == 0 and compare_with_next(documents.where("doc_id = 7")).count() == 1


def test_documents_with_ids_beyond_doubles_are_all_compared(spark):
    rng = random.Random(5)
    ids = sorted(rng.sample(range(1 << 62, (1 << 62) + 5000), 1000))
    rows = [(None, "none"), *((i, f"text of {i}") for i in ids)]
    expected = []
    for (doc_id, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 4
        expected.append((doc_id, hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()))
    for skipped in (0, 1):  # with and without a missing id
        if skipped:
            doc_id, text = rows[-1]
            expected = [*expected[1:-1], (doc_id, hashlib.sha256((text[:len(text) - len(text) // 4] + rows[1][1][:len(text) // 4]).encode()).hexdigest())]
        got = compare_with_next(spark.createDataFrame(rng.sample(rows[skipped:], len(rows) - skipped), "doc_id long, text string")).collect()
        assert sorted(map(repr, expected)) == sorted(repr((r.doc_id, r.edited_sha256)) for r in got)


def test_packing_holds_every_token_once_without_padding(spark, documents, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    # in lower case or composed, some letters end in a mark, which the vocabulary joins with a stop
    marks = spark.createDataFrame([(900, "ALİ. ALİ, ALİ \u0958. É."), (901, "ali. É,")], "doc_id long, text string")
    texts = documents.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id", "text").unionByName(marks).cache()
    pieces = {}
    sequences = {}
    for r in pack_documents(texts, path).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append(r)
    for r in texts.collect():
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(pieces.pop(r.doc_id), key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + p.length]))
            at += p.length
        assert at == len(ids)
    assert not pieces
    for rows in sequences.values():
        size = 0
        for p in sorted(rows, key=lambda p: p.offset):
            assert p.offset == size
            size += p.length
        assert size <= 2048 and size & (size - 1) == 0
    assert pack_documents(empty, path).count() == 0


def test_known_words_take_little_memory():
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    chosen = random.Random(5)
    texts = [" ".join("".join(chosen.choices("aeinorst", k=9)) for _ in range(1000)) for _ in range(40)]
    tokens.ids(pa.array(texts[:1]))
    tracemalloc.start()
    try:
        for text in texts[1:]:
            tokens.ids(pa.array([text]))
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(tokens) > 35_000 and held < 80 * len(tokens)


def test_different_words_with_one_hash_keep_their_ids():
    tokens = WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    bits = [i.bit_count() % 2 for i in range(4096)]  # swapping the letters of this sequence leaves its hash
    words = ["".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    assert len(set(hash_words(data, np.array([0, 4096]), np.array([4096, 8192])).tolist())) == 1
    for texts in (words[:1], words, words[::-1]):
        expected = [[*tokens.tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
        assert [found.tolist() for found in tokens.ids(pa.array(texts))] == expected


def test_languages_of_held_out_and_mixed_texts(spark):
    # invented languages: syllables with letters of their own frequencies
    rng = random.Random(3)
    kinds = {"aa": ["tha", "ing", "er", "wh"], "bb": ["lé", "que", "oi", "ré"], "cc": ["ске", "ния", "то", "да"]}
    text = lambda lang, n: " ".join("".join(rng.choices(kinds[lang], k=rng.randint(1, 4))) for _ in range(n))
    labelled = spark.createDataFrame([(text(lang, 60), lang) for lang in kinds for _ in range(30)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = fit_languages(labelled)
    assert model.languages == ["aa", "bb", "cc"]
    first, second = text("aa", 40), text("bb", 25)
    rows = [(i, text(lang, rng.randint(3, 3000)), lang) for i, lang in enumerate([*kinds] * 5)]
    odd = [(90, f"{first} {second}", "aa"), (91, None, "und"), (92, "", "und"), (93, "12 — 34 …", "und"), (94, "!?", "und")]
    documents = spark.createDataFrame(rows + odd, "doc_id long, text string, lang_pred string")
    got = {r.doc_id: r for r in text_languages(documents, model).collect()}
    assert {i: r.lang_pred for i, r in got.items()} == {i: lang for i, _, lang in rows + odd}
    spans = [tuple(s) for s in got[90].spans]
    assert [s[0] for s in spans] == ["aa", "bb"] and abs(spans[1][1] - len(first) - 1) < 12 and spans[1][2] == len(first) + 1 + len(second)
    assert with_language(documents, model).count() == 16
    nothing = text_languages(documents, fit_languages(labelled.limit(0))).collect()
    assert len(nothing) == 20 and {r.lang_pred for r in nothing} == {"und"}


def test_labels_are_the_best_of_all():
    rng = np.random.default_rng(1)

    def value(scores, path, switch):
        return scores[np.arange(len(path)), path].sum() - switch * np.count_nonzero(np.diff(path))

    for _ in range(60):
        first = np.cumsum([0, *rng.integers(0, 8, 4)])
        scores = rng.standard_normal((first[-1], 3)).astype(np.float32) * 3
        labels = viterbi(scores, first, 2.0, segment=int(rng.integers(1, 5)))
        for a, z in zip(first, first[1:]):
            every = np.stack(np.meshgrid(*[range(3)] * (z - a)), -1).reshape(-1, z - a) if z > a else np.empty((1, 0), int)
            assert value(scores[a:z], labels[a:z], 2.0) > max(value(scores[a:z], p, 2.0) for p in every) - 1e-4


def test_long_texts_are_labelled_as_a_whole():
    rng = np.random.default_rng(2)
    languages = np.repeat(rng.integers(0, 4, 100), rng.integers(1, 250, 100))
    scores = (rng.standard_normal((len(languages), 4)) * 4 + 3 * np.eye(4)[languages]).astype(np.float32)
    first = np.array([0, 10_000, 10_000, len(scores)])
    assert np.array_equal(viterbi(scores, first, 12.0), viterbi(scores, first, 12.0, segment=len(scores)))


def test_texts_in_scripts_of_no_known_language_go(spark):
    labelled = spark.createDataFrame([("the cat sat on the mat", "en"), ("кот сидел на ковре", "ru")], "text string, lang string")
    rows = [(0, "a dog ran"), (1, "собака бежала"), (2, "狗在跑步"), (3, "สุนัขกำลังวิ่ง"), (4, "ძაღლი გარბის"), (5, "շունը վազում է"),
            (6, "the word 狗 means dog"), (7, "狗在公园里跑步 dog"), (8, "ｆｕｌｌ ｗｉｄｔｈ"), (9, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in with_language(documents, fit_languages(labelled)).collect()) == [0, 1, 6, 8]


def test_copies_of_training_texts_count_once(spark):
    texts = [(f"{a}{b} text", lang) for lang, a in (("aa", "x"), ("bb", "y")) for b in "abcdefghij"]
    once = fit_languages(spark.createDataFrame(texts, "text string, lang string"), 20)
    copied = fit_languages(spark.createDataFrame(texts[:10] * 400 + texts[10:] + texts[10:11] * 100, "text string, lang string"), 20)
    assert copied.languages == once.languages == ["aa", "bb"] and np.array_equal(copied.chances, once.chances)


def test_preference_records(spark):
    # chat turns made up for the test
    schema = "conv_id long, turn long, role string, text string, prompt string"
    start = [(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Hello", "")]
    chosen = spark.createDataFrame(start + start[:1] + [(1, 2, "user", "Bye", ""), (1, 3, "assistant", "See you", ""), (1, 4, "user", None, ""),
                                                        (2, 0, "user", "a", ""), (3, 0, "user", "only here", ""), (None, 0, "user", "x", ""), (4, 0, None, "q", ""), (5, 0, "user", "same", "")], schema)
    rejected = spark.createDataFrame(start + [(1, 2, "user", "Bye", ""), (1, 3, "assistant", "No", ""), (2, 0, "user", "a", ""), (2, 1, "assistant", "é", ""),
                                              (4, 0, "assistant", "q", ""), (5, 0, "user", "same", ""), (5, 0, None, "same", "")], schema)
    got = {r.conv_id: r for r in preference_records(chosen, rejected).collect()}
    assert sorted(got) == [1, 2, 4]
    one = got[1]
    assert one.prompt_turns == 3 and one.prompt == "<|user|>\nHi\n<|assistant|>\nHello\n<|user|>\nBye\n"
    assert one.chosen == "<|assistant|>\nSee you\n<|user|>\n\n" and one.rejected == "<|assistant|>\nNo\n"
    assert [one.chosen[s.start:s.end] for s in one.chosen_mask] == ["See you\n"]
    assert [one.rejected[s.start:s.end] for s in one.rejected_mask] == ["No\n"]
    assert got[2].prompt_turns == 1 and got[2].chosen == "" and got[2].chosen_mask == [] and got[2].rejected == "<|assistant|>\né\n"
    assert got[4].prompt_turns == 0 and got[4].prompt == ""
    assert preference_records(chosen.limit(0), rejected).count() == 0
