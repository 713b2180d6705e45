"""Secrets in texts: all rules compiled into one deterministic automaton.

The rules' expressions become one automaton by subset construction, which is then
minimised into an array of transitions. It reads the bytes of a text once, from last
to first, for expressions turned round; so wherever it stops for a rule, a match of
that rule begins. From there a rule's own small automaton walks forward over the
match alone. Matches are leftmost, longest and don't overlap others of their kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.words import text_parts


@dataclass(frozen=True)
class Rule:
    """A kind of secret: what stands before its value, the value, and the fewest characters of the value.

    Expressions know ASCII characters, ``\\`` before one taken literally, ``[a-z]``,
    groups, ``|``, ``?``, ``*``, ``+`` and ``{n,}``. The value begins where the
    longest ``lead`` ends. A match with a shorter value is passed over and dropped.
    """

    kind: str
    lead: str
    value: str
    least: int = 1
    any_case: bool = False


ASSIGNED = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?""", "[A-Za-z0-9+/_.=-]+", 8, any_case=True)
ACCESS_KEY = Rule("access", "AKIA", "[A-Z0-9]+", 12)
HEX_DIGITS = Rule("hex", "", "[0-9a-f]{32,}")
RULES = (
    ASSIGNED,
    ACCESS_KEY,
    HEX_DIGITS,
    Rule("private_key", "-----BEGIN ", "[A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", "gh[opsu]_", "[A-Za-z0-9]+", 36),
    Rule("chat_token", "xox[abprs]-", "[A-Za-z0-9-]+", 10),
    Rule("signed_token", "eyJ", r"[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
)


class _Net:
    """A nondeterministic automaton: byte steps and free steps between numbered states."""

    def __init__(self):
        self.size, self.steps, self.free = 0, [], []

    def state(self) -> int:
        self.size += 1
        return self.size - 1

    def turned(self) -> _Net:
        """The same net read from last byte to first."""
        net = _Net()
        net.size, net.steps, net.free = self.size, [(b, on, a) for a, on, b in self.steps], [(b, a) for a, b in self.free]
        return net

    def add(self, expression: str, start: int, any_case: bool) -> int:
        """Adds an expression after ``start``; returns the state at its end."""
        end, rest = self._choice(expression, start, any_case)
        if rest:
            raise ValueError(f"unexpected {rest[0]!r} in {expression!r}")
        return end

    def _choice(self, rest: str, start: int, any_case: bool) -> tuple[int, str]:
        end = self.state()
        while True:
            last, rest = self._sequence(rest, start, any_case)
            self.free.append((last, end))
            if not rest.startswith("|"):
                return end, rest
            rest = rest[1:]

    def _sequence(self, rest: str, at: int, any_case: bool) -> tuple[int, str]:
        while rest and rest[0] not in "|)":
            first, item = self.state(), rest
            self.free.append((at, first))
            at, rest = self._item(item, first, any_case)
            if rest[:1] in ("?", "*", "+"):
                after = self.state()
                self.free += [(at, after)] + [(first, after)] * (rest[0] != "+") + [(at, first)] * (rest[0] != "?")
                at, rest = after, rest[1:]
            elif rest.startswith("{"):
                times, _, rest = rest[1:].partition(",}")
                for _ in range(int(times) - 1):
                    first = at
                    at, _ = self._item(item, first, any_case)
                self.free.append((at, first))
        return at, rest

    def _item(self, rest: str, start: int, any_case: bool) -> tuple[int, str]:
        if rest[0] == "(":
            end, rest = self._choice(rest[1:], start, any_case)
            return end, rest[1:]
        if rest[0] == "[":
            inside, _, rest = rest[1:].partition("]")
            chars = set()
            while inside:
                if len(inside) > 2 and inside[1] == "-":
                    chars |= set(range(ord(inside[0]), ord(inside[2]) + 1))
                    inside = inside[3:]
                else:
                    chars.add(ord(inside[0]))
                    inside = inside[1:]
        else:
            rest = rest[rest[0] == "\\" :]
            chars, rest = {ord(rest[0])}, rest[1:]
        if any_case:
            chars |= {ord(chr(c).swapcase()) for c in chars}
        end = self.state()
        self.steps.append((start, frozenset(chars), end))
        return end, rest


@dataclass(frozen=True)
class Automaton:
    """Transitions of a deterministic automaton; states from ``first_final`` up end a match of the rules in ``ends``.

    ``classes`` maps bytes that no state tells apart to one number. State numbers are
    multiples of the number of classes, so state + class is a place in ``table``. From
    ``dead`` no match is reached any more; it is -1 where matches begin anywhere.
    """

    classes: bytes
    table: list[int]
    start: int
    first_final: int
    dead: int
    ends: dict[int, tuple[int, ...]]

    def places(self, text: bytes) -> Iterator[tuple[int, int]]:
        """``(bytes read, state)`` wherever a match ends."""
        table, state, final = self.table, self.start, self.first_final
        for at, byte in enumerate(text.translate(self.classes), 1):
            state = table[state + byte]
            if state >= final:
                yield at, state

    def longest(self, text: bytes, at: int) -> int:
        """Where the longest match from ``at`` ends; ``at`` itself without one."""
        table, state, final, end = self.table, self.start, self.first_final, at
        for place in range(at, len(text)):
            state = table[state + self.classes[text[place]]]
            if state == self.dead:
                break
            if state >= final:
                end = place + 1
        return end


def _determine(net: _Net, starts: set[int], finals: dict[int, int], anywhere: bool) -> Automaton:
    """Subset construction and minimisation; with ``anywhere`` a match may begin at every byte."""
    free: dict[int, list[int]] = {}
    for a, b in net.free:
        free.setdefault(a, []).append(b)
    steps: dict[int, list[tuple[frozenset[int], int]]] = {}
    for a, on, b in net.steps:
        steps.setdefault(a, []).append((on, b))

    def closed(states: set[int]) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for b in free.get(todo.pop(), ()):
                if b not in seen:
                    seen.add(b)
                    todo.append(b)
        return frozenset(s for s in seen if s in steps or s in finals)

    kinds = {}
    sets = {on for _, on, _ in net.steps}
    classes = bytes(kinds.setdefault(frozenset(on for on in sets if byte in on), len(kinds)) for byte in range(256))
    sample = [classes.index(c) for c in range(len(kinds))]
    begin = closed(starts)
    numbers, order, rows = {begin: 0}, [begin], []
    for states in order:
        row = []
        for byte in sample:
            reached = {b for s in states for on, b in steps.get(s, ()) if byte in on}
            following = closed(reached | starts) if anywhere else closed(reached)
            if following not in numbers:
                numbers[following] = len(order)
                order.append(following)
            row.append(numbers[following])
        rows.append(row)
    table = np.array(rows)
    ends = [tuple(sorted({finals[s] for s in states if s in finals})) for states in order]
    # States are equal unless they end other rules or some byte leads them to unequal states.
    group = np.unique([str(e) for e in ends], return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    first = np.unique(group, return_index=True)[1]
    # States that end a match get the highest numbers.
    ranked = sorted(range(len(first)), key=lambda g: bool(ends[first[g]]))
    place = np.empty(len(first), np.int64)
    place[ranked] = np.arange(len(first)) * len(kinds)
    flat = [int(place[group[t]]) for g in ranked for t in table[first[g]]]
    final = {int(place[g]): ends[first[g]] for g in ranked if ends[first[g]]}
    dead = -1 if anywhere else int(place[group[numbers[frozenset()]]])
    return Automaton(classes, flat, int(place[group[0]]), min(final), dead, final)


def _forward(expression: str, any_case: bool) -> Automaton:
    net = _Net()
    start = net.state()
    return _determine(net, {start}, {net.add(expression, start, any_case): 0}, anywhere=False)


@lru_cache
def _compile(rules: tuple[Rule, ...]) -> tuple[Automaton, list[Automaton], list[Automaton]]:
    """The automaton of all rules turned round, and each rule's own, for a whole match and for its lead."""
    net, begins, ends = _Net(), {}, set()
    for number, rule in enumerate(rules):
        start = net.state()
        begins[start] = number
        ends.add(net.add(rule.lead + rule.value, start, rule.any_case))
    together = _determine(net.turned(), ends, begins, anywhere=True)
    whole = [_forward(rule.lead + rule.value, rule.any_case) for rule in rules]
    return together, whole, [_forward(rule.lead, rule.any_case) for rule in rules]


class Scanner:
    """Finds the secrets of texts under a list of rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.together, self.whole, self.leads = _compile(rules)

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """``(kind, start, end)`` in characters, by start and then by the order of the rules."""
        data = text.encode()
        begins: list[list[int]] = [[] for _ in self.rules]
        for read, state in self.together.places(data[::-1]):
            for rule in self.together.ends[state]:
                begins[rule].append(len(data) - read)
        found = []
        for number, rule in enumerate(self.rules):
            end = 0
            for start in reversed(begins[number]):
                if start >= end:
                    end = self.whole[number].longest(data, start)
                    if end - self.leads[number].longest(data, start) >= rule.least:
                        found.append((start, number, end))
        spans, read, characters = [], 0, 0
        for start, number, end in sorted(found):
            characters, read = characters + len(data[read:start].decode()), start
            spans.append((self.rules[number].kind, characters, characters + end - start))
        return spans


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets in each text of ``docs`` (``doc_id``, ``text``), as ``spans`` of a kind, a start and an end.

    Places count characters from 0; the end is exclusive. Spans come by start, then
    in the order of ``rules``; those of different kinds may overlap. Null and empty
    texts have none. Every row is scanned, repeated ones too; other columns are not read.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in text_parts(batches):
            found = [scanner.spans(text or "") for text in part.column("text").to_pylist()]
            spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in text] for text in found], _SPANS)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), spans], names=["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
