"""Secrets in texts, found by one automaton that reads every character once for all rules.

The rules' reversed expressions are compiled together, by subset construction
and minimisation, into one table of transitions.  Reading a text from its end,
the automaton is in an accepting state exactly where a match of some rule
begins.  From the leftmost such place each rule's own forward automaton finds
the longest match; the next one is looked for behind it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.automata import Nfa, StartFinder, add_regex, compiled, match_ends


@dataclass(frozen=True)
class Rule:
    """A secret is ``lead`` (may be empty) followed by a run of ``value`` characters.

    Matches are leftmost, longest and don't overlap; those whose value has
    fewer than ``min_value`` characters are dropped afterwards.  Where a run
    of value characters can only start a match at its beginning, ``value``
    may carry the minimum itself, which saves looking at short runs.
    """
    kind: str
    lead: str
    value: str
    min_value: int = 1


def either_case(word: str) -> str:
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in word)


_NAMES = "|".join(map(either_case, ("password", "passwd", "secret", "token", "api_?key")))

RULES = (
    Rule("assign", rf"(?:{_NAMES})[\"']?\x20*[:=]\x20*[\"']?", "[A-Za-z0-9+/_.=-]+", 8),
    Rule("access", "AKIA", "[A-Z0-9]+", 12),
    Rule("hex", "", "[0-9a-f]{32,}"),
    Rule("github", "gh[pousr]_", "[A-Za-z0-9]+", 36),
    Rule("slack", "xox[abprs]-", "[A-Za-z0-9-]+", 20),
    Rule("private_key", "-----BEGIN (?:[A-Z]+ )*PRIVATE KEY", "-----"),
)


class Scanner:
    """All rules compiled together.  Offsets count characters; non-ASCII ones match no rule."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = rules
        self.finder = StartFinder([partial(_reversed, pattern=r.lead + r.value) for r in rules], 128)
        self.leads = [compiled(partial(_forward, pattern=r.lead), 128) for r in rules]
        self.values = [compiled(partial(_forward, pattern=r.value), 128) for r in rules]

    def spans(self, text: str | None) -> list[tuple[int, int, int]]:
        """(rule number, start, end) of every match, by start and then rule."""
        data = _one_byte_each(text or "")
        found = []
        for rule, places in self.finder.starts(data).items():
            free = 0
            for start in places:
                if start >= free:
                    value_start, free = self._match(rule, data, start)
                    if free - value_start >= self.rules[rule].min_value:
                        found.append((start, rule, free))
        return [(rule, start, end) for start, rule, end in sorted(found)]

    def _match(self, rule: int, data: bytes, start: int) -> tuple[int, int]:
        """Where the value begins and where the longest match from ``start`` ends."""
        for middle in reversed(match_ends(self.leads[rule], data, start)):
            if ends := match_ends(self.values[rule], data, middle):
                return middle, ends[-1]
        raise ValueError(f"rule {self.rules[rule].kind} has no match at {start}")


def _forward(nfa: Nfa, begin: int, pattern: str) -> int:
    return add_regex(nfa, pattern, begin)


def _reversed(nfa: Nfa, begin: int, pattern: str) -> int:
    return add_regex(nfa, pattern, begin, backwards=True)


def _one_byte_each(text: str) -> bytes:
    """One byte for every character; those outside ASCII become 127, which is in no rule."""
    if text.isascii():
        return text.encode()
    return np.minimum(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32), 127).astype(np.uint8).tobytes()


@lru_cache(maxsize=4)
def scanner(rules: tuple[Rule, ...] = RULES) -> Scanner:
    """The compiled rules, built once per process."""
    return Scanner(rules)


def find_secrets(df: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES,
                 name: str = "secrets") -> DataFrame:
    """Add ``name``: all secrets of the whole text, as (kind, start, end) by start, then rule order.

    Starts and ends count characters from 0, ends are exclusive.  A null or
    empty text has an empty list.  A column ``name`` that exists is replaced.
    """
    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        found = scanner(rules).spans
        rows = [[{"kind": rules[k].kind, "start": a, "end": b} for k, a, b in found(t.as_py())] for t in texts]
        return pa.array(rows, type=pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                                       ("end", pa.int32())])))

    return df.withColumn(name, scan(F.col(f"`{text_col}`")))
