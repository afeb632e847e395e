"""Secret scans: all rules as one deterministic automaton over bytes.

Each rule's regex becomes a nondeterministic automaton of its reversed strings; subset construction joins all rules into
one deterministic automaton, and partition refinement makes it minimal. One backward pass over a text's bytes
then names every place where some rule's match begins. From these few places the rules' own regexes give the ends,
leftmost first and without overlaps within a rule.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.llm.words import text_bytes, text_slices


BLOCK = 1 << 16  # bytes of text whose places are Python numbers at once


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose `group` has fewer than `least` bytes are found, but not kept."""

    kind: str
    regex: bytes
    least: int = 1
    group: int = 0


RULES = (
    Rule("assign", rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", rb"AKIA[A-Z0-9]+", 20),
    Rule("hex", rb"[0-9a-f]{24,}"),  # as long as the run of such digits, so no shorter match could hide it
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", rb"gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", rb"xox[abeprs]-[A-Za-z0-9-]+", 20),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


class _Reversed:
    """A nondeterministic automaton for the reversed strings of several regexes."""

    def __init__(self):
        self.steps: list[list[tuple[frozenset[int], int]]] = []  # bytes, next state
        self.free: list[list[int]] = []  # next states that need no byte

    def state(self) -> int:
        self.steps.append([])
        self.free.append([])
        return len(self.steps) - 1

    def add(self, items, start: int, fold: bool = False) -> int:
        """Adds a parsed sequence behind the state `start` and returns the state behind it."""
        for kind, value in reversed(list(items)):
            if kind is op.SUBPATTERN:
                start = self.add(value[3], start, fold or bool(value[1] & re.IGNORECASE))
            elif kind is op.BRANCH:
                end = self.state()
                for branch in value[1]:
                    self.free[self.add(branch, start, fold)].append(end)
                start = end
            elif kind is op.MAX_REPEAT:
                least, most, item = value
                for _ in range(least):
                    start = self.add(item, start, fold)
                if most is op.MAXREPEAT:
                    loop, end = self.state(), self.state()
                    self.free[start] += [loop, end]
                    self.free[self.add(item, loop, fold)] += [loop, end]
                    start = end
                else:
                    end = self.state()
                    self.free[start].append(end)
                    for _ in range(most - least):
                        start = self.add(item, start, fold)
                        self.free[start].append(end)
                    start = end
            else:
                end = self.state()
                self.steps[start].append((_bytes(kind, value, fold), end))
                start = end
        return start

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            new = [s for s in self.free[todo.pop()] if s not in found]
            found.update(new)
            todo += new
        return frozenset(found)


def _bytes(kind, value, fold: bool) -> frozenset[int]:
    if kind is op.LITERAL:
        found = {value}
    elif kind is op.IN and all(k in (op.LITERAL, op.RANGE) for k, _ in value):
        found = set().union(*({v} if k is op.LITERAL else range(v[0], v[1] + 1) for k, v in value))
    else:
        raise ValueError(f"rules can't use {kind}")
    return frozenset(found | set(bytes(found).swapcase()) if fold else found)


@dataclass(frozen=True)
class Automaton:
    """table[state][byte] is the next state; states from `accepting` on end a match of rules[state - accepting]."""

    table: list[list[int]]
    accepting: int
    rules: list[tuple[int, ...]]
    start: int

    def begins(self, data: bytes) -> np.ndarray:
        """For each place, 1 + state - accepting if a match begins there, else 0; two bytes a place."""
        table, accepting, state, at = self.table, self.accepting, self.start, len(data)
        found = array("H", bytes(2 * at))
        for byte in reversed(data):
            state = table[state][byte]
            at -= 1
            if state >= accepting:
                found[at] = state - accepting + 1
        return np.frombuffer(found, np.uint16)


def compile_rules(rules: tuple[Rule, ...] = RULES) -> Automaton:
    """The minimal automaton of all rules' reversed matches behind any bytes."""
    nfa = _Reversed()
    root = nfa.state()
    ends = {nfa.add(parser.parse(rule.regex), root): i for i, rule in enumerate(rules)}

    # subset construction
    first = nfa.closure([root])
    numbers, table, todo = {first: 0}, [], [first]
    for states in todo:
        to: list[set[int]] = [set() for _ in range(256)]
        for s in states:
            for allowed, end in nfa.steps[s]:
                for byte in allowed:
                    to[byte].add(end)
        row, closed = [], {}
        for targets in map(frozenset, to):
            if targets not in closed:
                closed[targets] = nfa.closure(targets | {root})
            if closed[targets] not in numbers:
                numbers[closed[targets]] = len(numbers)
                todo.append(closed[targets])
            row.append(numbers[closed[targets]])
        table.append(row)
    told = [tuple(sorted(ends[s] for s in states if s in ends)) for states in numbers]

    # minimisation: states stay together as long as they tell the same and step to the same classes
    names = {t: i for i, t in enumerate(sorted(set(told)))}
    classes = np.array([names[t] for t in told])
    steps = np.array(table)
    while True:
        _, new = np.unique(np.column_stack([classes, classes[steps]]), axis=0, return_inverse=True)
        if new.max() == classes.max():
            break
        classes = new.ravel()

    one_each = {int(c): i for i, c in enumerate(classes)}
    order = sorted(one_each, key=lambda c: (bool(told[one_each[c]]), c))
    place = {c: i for i, c in enumerate(order)}
    rows = [[place[int(classes[s])] for s in table[one_each[c]]] for c in order]
    accepted = [told[one_each[c]] for c in order if told[one_each[c]]]
    return Automaton(rows, len(order) - len(accepted), accepted, place[int(classes[0])])


def find_secrets(data: bytes, automaton: Automaton, rules: tuple[Rule, ...], regexes: list[re.Pattern]) -> list[tuple[int, int, int]]:
    """(start, rule, end) of all secrets in order."""
    free, found = [0] * len(rules), []
    begins = automaton.begins(data)
    for block in range(0, len(data), BLOCK):
        for at in (np.flatnonzero(begins[block:block + BLOCK]) + block).tolist():
            for i in automaton.rules[begins[at] - 1]:
                if at >= free[i]:
                    match = regexes[i].match(data, at)
                    free[i] = match.end()
                    if match.end(rules[i].group) - match.start(rules[i].group) >= rules[i].least:
                        found.append((at, i, match.end()))
    return sorted(found)


def _characters_before(data: np.ndarray, places: set[int]) -> dict[int, int]:
    """How many code points begin before each place."""
    counts, at, total = {}, 0, 0
    for place in sorted(places):
        total += sum(int(np.count_nonzero((data[i:min(i + BLOCK, place)] & 0xC0) != 0x80)) for i in range(at, place, BLOCK))
        counts[place], at = total, place
    return counts


def _scan(rules: tuple[Rule, ...], batches) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, list]]:
    automaton, regexes = compile_rules(rules), [re.compile(r.regex) for r in rules]
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        texts = (data[a:z].tobytes() for a, z in zip(offsets.tolist(), offsets[1:].tolist()))
        yield batch, data, offsets, [find_secrets(t, automaton, rules, regexes) for t in texts]


def _spans(rules: tuple[Rule, ...]):
    def scan(batches) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, found in _scan(rules, batches):
            rows = []
            for low, high, secrets in zip(offsets.tolist(), offsets[1:].tolist(), found):
                chars = _characters_before(data[low:high], {x for a, _, z in secrets for x in (a, z)})
                rows.append([{"kind": rules[i].kind, "start": chars[a], "end": chars[z]} for a, i, z in secrets])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "spans": pa.array(rows, kind)})
    return scan


def secret_spans(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of documents (doc_id, text).

    `spans` are (kind, start, end) in code points, the end exclusive, by start and then by the rules' order. Spans of one
    kind don't overlap; those of different kinds may. Null and empty texts have none. Repeated rows are rows of their
    own. Other columns are ignored.
    """
    return documents.select(documents["doc_id"].cast("long").alias("doc_id"), "text").mapInArrow(
        _spans(rules), "doc_id long, spans array<struct<kind:string,start:long,end:long>>")


def without_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The same rows and columns; in `text`, every stretch covered by secrets is replaced by [secret]."""
    def replaced(batches) -> Iterator[pa.RecordBatch]:
        for batch, data, offsets, found in _scan(rules, batches):
            texts = batch.column("text").to_pylist()
            for row, secrets in enumerate(found):
                if secrets:
                    whole, parts, at = texts[row].encode(), [], 0
                    for start, _, end in secrets:
                        if start >= at:
                            parts += [whole[at:start], b"[secret]"]
                        at = max(at, end)
                    texts[row] = b"".join([*parts, whole[at:]]).decode()
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))
    return documents.mapInArrow(replaced, documents.schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of the common kinds every document has, and where secrets of all kinds lie."""
    rows = secret_spans(read(spark, folder, "documents"))
    common = [rule.kind for rule in RULES[:3]]
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    return rows.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in common),
                       F.sha2(joined(of(*common)), 256).alias("base_sha256"), joined("spans").alias("spans"))
