"""Mixes of overlapping sources against a linear search of all flows, and quotas against the texts taken."""

import itertools
import random
from collections import Counter
from fractions import Fraction

from sluice.llm.mixing import count_words, mix, route, shared_out
from pyspark.sql import functions as F


def best(sizes, quotas, copies):
    """Most words and then fewest repeats, over all ways to give words to sources."""
    ways = []
    for words, sources in sizes.values():
        each = [range(copies * words + 1)] * len(sources)
        ways.append([dict(zip(sources, w)) for w in itertools.product(*each) if sum(w) <= copies * words])
    found = []
    for way in itertools.product(*ways):
        total = Counter()
        for part in way:
            total.update(part)
        if all(total[s] <= quotas.get(s, 0) for s in total):
            cost = sum(max(0, sum(part.values()) - words) for part, (words, _) in zip(way, sizes.values()))
            found.append((-sum(total.values()), cost))
    return min(found)


def test_flow_costs_least():
    rng = random.Random(2)
    for _ in range(60):
        sizes = {str(i): (rng.randint(0, 3), rng.sample("abc", rng.randint(0, 2))) for i in range(3)}
        quotas = {s: rng.randint(0, 6) for s in "abc"[:rng.randint(1, 3)]}
        flow = route(sizes, quotas, 2)
        given = [sum(to.values()) for to in flow.values()]
        total = Counter()
        for to in flow.values():
            assert min(to.values(), default=0) >= 0
            total.update(to)
        assert all(total[s] <= quotas[s] for s in total)
        repeats = sum(max(0, g - words) for g, (words, _) in zip(given, sizes.values()))
        assert (-sum(given), repeats) == best(sizes, quotas, 2)


def test_shares_stop_at_the_copies():
    assert shared_out({"b": 10, None: 10, "a": 1}, (3, 1, 2), Fraction(30), 2) == {"a": 2, "b": Fraction(28, 3), None: Fraction(56, 3)}
    assert shared_out({"a": 0, "b": 5}, (3, 1, 2), Fraction(7), 2) == {"a": 0, "b": 7}
    assert shared_out({}, (1,), Fraction(0), 2) == {}


def test_quotas_are_met_by_seeded_texts(spark):
    rng = random.Random(3)
    rows = [(i, rng.randint(0, 50), rng.choice([["a"], ["a", "b"], ["b", "a", "a"], ["c"], [None]]), 1) for i in range(600)]
    rows += [(700, 9000, ["b"], 1), (701, None, ["c"], 1), (702, 5, [], 1), (703, 5, None, 1), (704, 5, ["no quota"], 1)]
    texts = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>, taken long").repartition(5)
    size = Counter()
    for _, words, sources, _ in rows:
        size[json_key(sources)] += words or 0
    quotas = {"a": size["a"] + 100, "b": 7000, "c": size["c"] * 2 - 1, None: 333}
    got = mix(texts, quotas).collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows)
    assert all(0 <= r.taken <= 2 * r.size for r in got)
    taken = Counter()
    for r in got:
        taken[json_key(r.sources)] += r.taken
    assert taken["c"] == quotas["c"] and taken["None"] == 333 and sum(taken.values()) == sum(quotas.values())
    assert taken[""] == taken["no quota"] == 0
    assert sum(0 < r.taken % max(1, r.size) for r in got) <= 5
    again = mix(texts.repartition(2), quotas).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in got)
    other = mix(texts, quotas, seed=1).collect()
    assert sorted((r.doc_id, r.taken) for r in other) != sorted((r.doc_id, r.taken) for r in got)


def json_key(sources):
    return " ".join(sorted({str(s) for s in sources or []}))


def test_repeated_rows_share_and_an_empty_table_gives_nothing(spark):
    texts = spark.createDataFrame([(1, 10, ["a"])] * 7, "doc_id long, size long, sources array<string>")
    assert [r.taken for r in mix(texts, {"a": 100}).collect()] == [14] * 7
    assert [r.taken for r in mix(texts, {"a": 500}).collect()] == [20] * 7
    assert [r.taken for r in mix(texts, {}).collect()] == [0] * 7
    assert mix(texts.limit(0), {"a": 5}).count() == 0


def test_words_are_counted(spark):
    texts = [None, "", " ", "x", " a\tb\x0bc\x0cd\re\n", "é　ü x\xa0y", "x" * 99]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(count_words(F.col("text")).alias("n")).collect()
    assert [r.n for r in rows] == [0, 0, 0, 1, 5, 2, 1]
