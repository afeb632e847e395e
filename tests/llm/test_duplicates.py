"""Near-duplicate components and repeated passages against brute force."""

import random
import re
from collections import Counter

from sluice.llm.components import connected
from sluice.llm.ngram_join import similar_documents, without_near_duplicates
from sluice.llm.suffix_dedup import without_repeats
from sluice.llm.suffix_runs import common, encode, merge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return set(zip(*(words[i:] for i in range(5)))) or ({tuple(words)} if words else set())


def components(rows):
    sets = [shingles(t) for _, t in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if rows[i][0] is not None and rows[j][0] is not None and a and 100 * len(a & b) >= 75 * len(a | b):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    least = {}
    for (doc_id, _), x in zip(rows, label):
        if doc_id is not None:
            least[x] = min(least.get(x, doc_id), doc_id)
    return [(d, len(s), least[x] if d is not None else None) for (d, _), s, x in zip(rows, sets, label)]


def test_components_equal_brute_force(documents, empty):
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    assert Counter(map(tuple, similar_documents(documents).collect())) == Counter(components(rows))
    assert similar_documents(empty).count() == 0


def test_one_document_of_each_component_stays(documents):
    kept = without_near_duplicates(documents)
    assert kept.columns == documents.columns
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    expected = {d for d, _, c in components(rows) if d == c and d is not None}
    got = [r.doc_id for r in kept.collect() if r.doc_id is not None]
    assert set(got) == expected
    assert got.count(3) == 1 and got.count(5) == 2  # repeated rows; another text under a known id


def test_near_copies_go_whatever_their_ids(spark):
    text = lambda name, last: " ".join(f"{name}{i}" for i in range(60)) + f" {last}"
    rows = [(1, text("a", "x")), (1, text("a", "y")), (2, text("b", "x")), (3, text("b", "y")), (3, text("c", "x")),
            (None, text("c", "y")), (None, text("d", "x")), (None, text("d", "y")), (None, None), (4, None), (5, "")]
    kept = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((r.doc_id or 0, (r.text or "")[:1]) for r in kept)) == [(0, ""), (0, "d"), (1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (2, 1)]
    got = {r.node: r.label for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)}


def test_repeated_passages_equal_brute_force(documents, empty):
    texts = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    windows = Counter(t[i:i + 200] for _, t in texts for i in range(len(t) - 199))
    expected = Counter()
    for doc_id, t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - 199):
            if windows[t[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(t, gone) if not g)
        expected[(doc_id, len(t), sum(gone), (b"\0" + gone).count(b"\0\1"), kept)] += 1
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(documents).collect())
    assert got == expected and any(0 < removed < size for _, size, removed, *_ in got)
    assert without_repeats(empty).count() == 0


def test_merged_runs_are_sorted_with_their_common_lengths():
    rng = random.Random(1)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randint(0, 12))) for _ in range(rng.randint(0, 9)))
                for _ in range(rng.randint(1, 9))]
        order, shared = merge([encode(run) for run in runs])
        feeds = [iter(run) for run in runs]
        merged = [next(feeds[i]) for i in order]
        assert merged == sorted(sum(runs, []))
        assert shared.tolist() == [0] * bool(merged) + [common(a, b) for a, b in zip(merged, merged[1:])]
