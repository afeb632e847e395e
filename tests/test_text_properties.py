"""Tokenising and salary parsing on generated lines, against a plain Python implementation."""

import random
import re
from decimal import Decimal

from samples import lines_df
from sluice.operators import postings as po
from sluice.sources import dimension as dim

WS = " \t\n\r\x0b\x0c"
# Pieces for made-up lines: ASCII whitespace, Unicode spaces that are not separators, salary parts.
PIECES = [" ", "\t", "  ", "\x0b", "\x0c", "\r", "\n", "　", " ", "-", "/", ".", "0", "1", "2", "5",
          "12", "0.8", "万", "千", "元", "年", "月", "天", "以上", "面议", "a", "东岚", "工程师"]
SALARY = re.compile(r"(?:[^-/]*-)?([0-9]+(?:[.][0-9]+)?)([^0-9./])/(.*)", re.S)


def _tokens(line):
    body = line.rstrip(WS)
    return [] if body == "" else re.split(f"[{WS}]+", body)


def _yuan(salary):
    m = SALARY.fullmatch(salary)
    if not m:
        return None
    unit = {"千": 1000, "元": 1}.get(m.group(2), 10000)
    return (Decimal(m.group(1)) * unit * (1 if m.group(3) == "年" else 12)).quantize(Decimal("0.0001"))


def _lines(seed, n=400):
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if rng.random() < 0.5:  # five-ish fields with a salary-like fourth one
            salary = "".join(rng.choice(PIECES[9:24]) for _ in range(rng.randint(0, 6)))
            fields = ["工程师", "公司", "东岚", salary, "11-22"]
            seps = [rng.choice(["\t", " ", "  ", "　", " \t"]) for _ in range(4)]
            line = "".join(f + s for f, s in zip(fields, seps + [""])) + rng.choice(["", " ", "\t ", "\n"])
            line = rng.choice(["", " "]) + line
        else:
            line = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12)))
        out.append(line)
    return out


def test_postings_match_python(spark):
    lines = _lines(7)
    got = {r.line_no: r for r in po.normalize_salaries(po.parse_postings(lines_df(spark, lines))).collect()}
    expected = {}
    for i, line in enumerate(lines, start=1):
        t = _tokens(line)
        if len(t) == 5:
            expected[i] = (t, _yuan(t[3]))
    assert set(got) == set(expected)
    for i, (t, yuan) in expected.items():
        r = got[i]
        assert [r.title, r.company, r.city, r.salary, r.posted] == t
        assert r.yuan_per_year == yuan, (t[3], r.yuan_per_year, yuan)
    rejects = {r.line_no: r.token_count for r in po.posting_rejects(lines_df(spark, lines)).collect()}
    for i, line in enumerate(lines, start=1):
        t = _tokens(line)
        if len(t) != 5:
            assert rejects[i] == len(t)


def test_dimension_tokens_match_python(spark):
    lines = _lines(11, 200)
    got = {r.line_no: (r.code, r.name) for r in dim.dimension_entries(lines_df(spark, lines)).collect()}
    expected = {}
    for i, line in enumerate(lines, start=1):
        words = [w for w in re.split(f"[{WS}]+", line) if w]
        if len(words) >= 2:
            expected[i] = (words[0], words[1])
    assert got == expected
