"""Runs of repeated words against a search of every period at every place."""

import hashlib
import random
import re

from sluice.llm.periodic_runs import collapse_runs, run_digests

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, x in enumerate(same):
            if not x:
                length = i - start + q
                part = words[start:start + length]
                smaller = any(part[p:] == part[:-p] for p in range(1, q))
                if length >= max(6, 4 * q) and not smaller:
                    found.append((start, length, q))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, found):
    gone = {i for start, length, q in found for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def digests(text):
    words = WORD.findall(text or "")
    found = runs(words)
    start, length, q = min(found, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(found), start, length, q, 1000 * length // q if q else None,
            sha("".join(f"{a},{b},{c}\n" for a, b, c in found)), sha(collapsed(words, found)))


def texts():
    rng = random.Random(7)
    for _ in range(150):
        words = []
        while len(words) < 40:
            part = rng.choices(["a", "b", "A", "é", "ab"], k=rng.randint(1, 9))
            words += (part * 9)[:rng.randint(1, 60)]
        yield "".join(w + rng.choice([" ", "\n", "\t \x0b"]) for w in words)
    yield from (None, "", " \n", "one", "x " * 5, "x " * 6, "x " * 5000, " lead in " * 7, "a b " * 3 + "a", "a b " * 4)


def test_runs_equal_brute_force(spark):
    rows = [(i, t, "clash") for i, t in enumerate(texts())] + [(0, "x " * 9, "clash"), (None, "y " * 9, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli, r.runs_sha256, r.collapsed_sha256)
           for r in run_digests(documents).collect()}
    assert got == {(i, *digests(t)) for i, t, _ in rows}
    assert run_digests(documents.limit(0)).count() == 0


def test_texts_longer_than_a_slice_are_whole(spark):
    long = " ".join(f"w{i}" for i in range(300_000)) + " again and" * 20 + " end"
    row, = collapse_runs(spark.createDataFrame([(1, long)], "doc_id long, text string")).collect()
    assert [tuple(r) for r in row.runs] == [(300_000, 40, 2)]
    assert row.collapsed == long.replace(" again and" * 20, " again and")
