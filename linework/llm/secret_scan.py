"""Secrets in texts, found by one automaton for all rules.

All rules are compiled into one table of transitions, and each byte of a text is looked up in it
once. A block of texts is cut into lanes, behind bytes that no secret holds, and all lanes move on
together, a byte at a time. Around the few places where a rule is met, its own automaton then measures
the secrets from their first to their last character.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linework.llm.automaton import Automaton
from linework.llm.frames import map_columns
from linework.llm.words import text_blocks

LANES = 4096
#: Fewer lanes than this are followed one by one.
FEW_LANES = 12
#: So many characters are enough to look closer at a secret without head or lead; one is, behind a head or lead.
#: Counting more would only enlarge the table.
ENOUGH = 8


@dataclass(frozen=True)
class Rule:
    """Secrets made of a ``head`` and one or more characters of the class ``tail``, ``least`` characters in all.

    ``lead`` is what must stand before them; it is part of the span but not of the secret. As with
    re.finditer, spans of a kind don't overlap, and shorter secrets also take their place.
    """

    kind: str
    tail: bytes
    least: int
    head: bytes = b""
    lead: bytes = b""


ASSIGNED = Rule("assign", b"[A-Za-z0-9+/_.=-]", 8, lead=rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""")
# Published formats of access keys and tokens.
RULES = (
    ASSIGNED,
    Rule("access", b"[A-Z0-9]", 16, head=b"AKIA"),
    Rule("hex", b"[0-9a-f]", 32),
    Rule("github", b"[A-Za-z0-9]", 40, head=b"gh[opsu]_"),
    Rule("slack", b"[A-Za-z0-9-]", 20, head=b"xox[abprs]-"),
    Rule("google", b"[A-Za-z0-9_-]", 39, head=b"AIza"),
)


class Scanner:
    """The compiled rules. Built once and sent to the tasks."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        self.all = Automaton([r.lead + r.head + r.tail * (1 if r.lead or r.head else min(ENOUGH, r.least)) for r in rules], anywhere=True)
        self.whole = [Automaton([r.lead + r.head + r.tail + b"+"]) for r in rules]
        self.lead = [Automaton([r.lead]) for r in rules]
        self.resets = self.all.resets()
        if not self.resets[10]:
            raise ValueError("a rule must not match line ends")

    def places(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where any rule is met (position and state), and the places behind all bytes that no secret holds."""
        width = self.all.table.shape[1]
        table = (self.all.table * width).astype(np.int32).ravel()
        met = np.repeat(self.all.found > 0, width)
        kind, cuts = self.all.kind[data], np.flatnonzero(self.resets[data]) + 1
        begins = np.unique(np.append(0, cuts[np.searchsorted(cuts, np.arange(1, LANES) * len(data) // LANES).clip(max=len(cuts) - 1)]))
        length = np.diff(np.append(begins, len(data)))
        order = np.argsort(-length, kind="stable")
        at, length = begins[order], length[order]
        state, n, step = np.zeros(len(at), np.int32), len(at), 0
        positions, states = [], []
        while True:
            while n and length[n - 1] <= step:
                n -= 1
            if n < FEW_LANES:
                break
            state[:n] = table[state[:n] + kind[at[:n] + step]]
            hit = np.flatnonzero(met[state[:n]])
            if len(hit):
                positions.append(at[hit] + step)
                states.append(state[hit] // width)
            step += 1
        for lane in range(n):
            found = self._follow(int(state[lane]) // width, kind[at[lane] + step : at[lane] + length[lane]].tolist(), int(at[lane]) + step)
            positions.append(np.array([p for p, _ in found], np.int64))
            states.append(np.array([s for _, s in found], np.int64))
        return np.concatenate([*positions, np.zeros(0, np.int64)]), np.concatenate([*states, np.zeros(0, np.int64)]).astype(np.int64), cuts

    def _follow(self, state: int, kinds: list[int], begin: int) -> list[tuple[int, int]]:
        rows, _, found = self.all._lists()
        out = []
        for i, k in enumerate(kinds, begin):
            state = rows[state][k]
            if found[state]:
                out.append((i, state))
        return out

    def measure(self, part: bytes, rule: int) -> list[tuple[int, int]]:
        """Spans of one rule in ``part``, from the left and without overlap."""
        out, at = [], 0
        while at < len(part):
            end = self.whole[rule].longest(part, at)
            if end < 0:
                at += 1
                continue
            if end - self.lead[rule].longest(part, at) >= self.rules[rule].least:
                out.append((at, end))
            at = end
        return out

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, str]]]:
        """(start, end, kind) of every secret of each text, in code points, by start and order of the rules."""
        whole = b"\n".join(texts) + b"\n"
        data = np.frombuffer(whole, np.uint8)
        positions, states, cuts = self.places(data)
        out: list[list[tuple[int, int, str]]] = [[] for _ in texts]
        if not len(positions):
            return out
        firsts = np.cumsum([0] + [len(t) + 1 for t in texts])
        chars = np.cumsum((data & 0xC0) != 0x80)
        part = np.searchsorted(cuts, positions, side="right")
        spans = []
        for rule in range(len(self.rules)):
            for p in np.unique(part[self.all.found[states] >> rule & 1 > 0]).tolist():
                begin = int(cuts[p - 1]) if p else 0
                spans += [(begin + a, rule, begin + b) for a, b in self.measure(whole[begin : int(cuts[p])], rule)]
        for begin, rule, end in sorted(spans):
            text = int(np.searchsorted(firsts, begin, side="right")) - 1
            before = int(chars[firsts[text]]) - 1
            out[text].append((int(chars[begin]) - 1 - before, int(chars[end]) - 1 - before, self.rules[rule].kind))
        return out


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``, an array of (start, end, kind), for every row and its whole text.

    Places count code points and ends are exclusive. Null and empty texts have no secrets.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def finder():
        def find(ids, column):
            found = []
            for _, run in text_blocks(t.as_py() for t in column):
                found += scanner.value.scan(run)
            rows = [[{"start": a, "end": b, "kind": k} for a, b, k in f] for f in found]
            return {id_col: ids, "secrets": pa.array(rows, spans)}

        return find

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(id_col, text), finder, f"`{id_col}` {kind}, secrets array<struct<start: long, end: long, kind: string>>")
