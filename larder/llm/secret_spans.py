"""Find secrets in texts with one automaton for all rules.

The rules' patterns are compiled together. Subset construction and
minimisation give two tables of byte transitions: one reads a text backwards
and marks every byte at which some rule can match, the other gives the
longest match from a mark. A text is thus read once, however many rules there
are, and only found matches are read again.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: What stands between the lines of a key, also if it is quoted in source code or JSON.
_BREAK = r"""([\x09\x0a\x0d\x20"']|\\[nr])"""
_KEY_HEADER = r"(Proc-Type:\x20*4,ENCRYPTED|DEK-Info:\x20*[A-Z0-9-]+,[0-9A-Fa-f]+)"
#: All up to the END line; without one, the lines of base64, of which the last may be short.
_KEY_BODY = (
    rf"(({_BREAK}|{_KEY_HEADER}|[A-Za-z0-9+/=])*-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
    rf"|({_BREAK}+{_KEY_HEADER})*({_BREAK}+[A-Za-z0-9+/=]{{16,}})+({_BREAK}+[A-Za-z0-9+/=]+)?)?"
)

#: Kind, pattern, and the pattern that a match must also fit to be kept (empty: any).
#: Matches of a kind are leftmost, longest and do not overlap; dropped ones count as read.
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12,}""",
    ),
    ("access", r"AKIA[A-Z0-9]{14,}", ""),
    ("hex", r"[0-9a-f]{16,}", ""),
    ("private_key", r"-----BEGIN\x20[A-Z\x20]*PRIVATE\x20KEY-----" + _KEY_BODY, ""),
    ("hosting", r"gh[opsur]_[A-Za-z0-9]+", r"gh[opsur]_[A-Za-z0-9]{36,}"),
    ("chat", r"xox[abprs]-[A-Za-z0-9-]+", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
    (
        "web_token",
        r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+",
        r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{16,}",
    ),
)
BASE_KINDS = ("assign", "access", "hex")
SPANS = "array<struct<kind:string,start:long,end:long>>"


# Patterns are held as nested tuples: ("set", bytes), ("all", parts), ("any", parts), ("times", part, low, high).


def parse(pattern: str) -> tuple:
    """The tree of a pattern of literals, classes, groups, ``|`` and repeats over bytes."""
    tokens = re.findall(r"\\x[0-9a-f]{2}|\\.|\[(?:\\.|[^\]])+\]|\(\?i:|\{\d+(?:,\d*)?\}|.", pattern, re.S)

    def char(token: str) -> int:
        return int(token[2:], 16) if token.startswith("\\x") else ord(token[-1])

    def members(token: str) -> frozenset[int]:
        if token[0] != "[":
            return frozenset([char(token)])
        found: set[int] = set()
        for low, high in re.findall(r"(\\x[0-9a-f]{2}|\\.|.)(?:-(\\x[0-9a-f]{2}|\\.|.))?", token[1:-1], re.S):
            found.update(range(char(low), char(high or low) + 1))
        return frozenset(found)

    def either(at: int, fold: bool) -> tuple[tuple, int]:
        options, parts = [], []
        while at < len(tokens) and tokens[at] != ")":
            token = tokens[at]
            if token == "|":
                options.append(("all", parts))
                parts, at = [], at + 1
                continue
            if token in ("(", "(?i:"):
                part, at = either(at + 1, fold or token != "(")
            else:
                part = members(token)
                if fold:
                    part |= {ord(c) for b in part if chr(b).isalpha() for c in (chr(b).lower(), chr(b).upper())}
                part = ("set", part)
            at += 1
            if at < len(tokens) and (m := re.fullmatch(r"([?*+])|\{(\d+)(,?)(\d*)\}", tokens[at])):
                if m[1]:
                    low, high = {"?": (0, 1), "*": (0, None), "+": (1, None)}[m[1]]
                else:
                    low = int(m[2])
                    high = int(m[4]) if m[4] else None if m[3] else low
                part, at = ("times", part, low, high), at + 1
            parts.append(part)
        options.append(("all", parts))
        return ("any", options), at

    return either(0, False)[0]


def _reversed(tree: tuple) -> tuple:
    if tree[0] == "set":
        return tree
    if tree[0] == "times":
        return ("times", _reversed(tree[1]), *tree[2:])
    parts = [_reversed(x) for x in tree[1]]
    return (tree[0], parts[::-1] if tree[0] == "all" else parts)


def _without_optional_end(tree: tuple) -> tuple:
    """``tree`` without last parts that may be empty: they do not decide where a match can start."""
    options = []
    for _, parts in tree[1]:
        while len(parts) > 1 and parts[-1][0] == "times" and parts[-1][2] == 0:
            parts = parts[:-1]
        options.append(("all", parts))
    return ("any", options)


class Automaton:
    """Transition rows of a minimal deterministic automaton for several patterns.

    ``rows[state][byte]`` is the next state, ``accepts[state]`` has bit *i* if
    the bytes read so far (anchored) or some end of them (searching) match
    pattern *i*. States of ``first_accepting`` and above accept something.
    An anchored automaton stops in ``dead``, from which nothing can match.
    """

    def __init__(self, trees: list[tuple], anchored: bool):
        self._free: list[list[int]] = []
        self._moves: list[list[tuple[frozenset[int], int]]] = []
        start = self._state()
        ends = {}
        for i, tree in enumerate(trees):
            begin = self._state()
            self._free[start].append(begin)
            ends[self._add(tree, begin)] = i
        self._build(start, ends, anchored)

    def _state(self) -> int:
        self._free.append([])
        self._moves.append([])
        return len(self._free) - 1

    def _add(self, tree: tuple, at: int) -> int:
        """Add the states of ``tree`` after ``at``; return the one reached by a match."""
        kind = tree[0]
        if kind == "set":
            end = self._state()
            self._moves[at].append((tree[1], end))
            return end
        if kind == "all":
            for part in tree[1]:
                at = self._add(part, at)
            return at
        end = self._state()
        if kind == "any":
            for part in tree[1]:
                begin = self._state()
                self._free[at].append(begin)
                self._free[self._add(part, begin)].append(end)
            return end
        _, part, low, high = tree
        for _ in range(low):
            at = self._add(part, at)
        self._free[at].append(end)
        if high is None:
            loop = self._state()
            self._free[at].append(loop)
            again = self._add(part, loop)
            self._free[again] += [loop, end]
        else:
            for _ in range(high - low):
                at = self._add(part, at)
                self._free[at].append(end)
        return end

    def _closure(self, states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for x in self._free[todo.pop()]:
                if x not in seen:
                    seen.add(x)
                    todo.append(x)
        return frozenset(x for x in seen if self._moves[x] or x in self._ends)

    def _build(self, start: int, ends: dict[int, int], anchored: bool) -> None:
        self._ends = ends
        used = {s for moves in self._moves for s, _ in moves}
        kinds: dict[tuple, int] = {}
        of_byte = [kinds.setdefault(tuple(b in s for s in used), len(kinds)) for b in range(256)]
        sample = {k: b for b, k in enumerate(of_byte)}
        first = self._closure([start])
        numbers, todo, table = {first: 0}, [first], []
        for states in todo:
            row = []
            for k in range(len(kinds)):
                reached = [to for x in states for s, to in self._moves[x] if sample[k] in s]
                target = self._closure(reached if anchored else [*reached, start])
                if target not in numbers:
                    numbers[target] = len(numbers)
                    todo.append(target)
                row.append(numbers[target])
            table.append(row)
        accepts = np.array([sum({1 << ends[x] for x in states if x in ends}) for states in todo], dtype=np.int64)
        steps = np.array(table)
        groups = np.unique(accepts, return_inverse=True)[1]
        while True:  # split groups until all members of each go to the same groups
            finer = np.unique(np.column_stack([groups, groups[steps]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == groups.max():
                break
            groups = finer
        _, member = np.unique(groups, return_index=True)
        order = np.argsort(accepts[member] != 0, kind="stable")
        place = np.argsort(order)
        small = place[groups[steps[member[order]]]]
        self.rows = [row[of_byte].tolist() for row in small]
        self.accepts = accepts[member[order]].tolist()
        self.first_accepting = next((i for i, x in enumerate(self.accepts) if x), len(self.accepts))
        self.start = int(place[groups[0]])
        self.dead = next((i for i, r in enumerate(small.tolist()) if set(r) == {i} and not self.accepts[i]), -1)
        del self._free, self._moves, self._ends


@lru_cache(maxsize=4)
def compiled(rules: tuple) -> tuple[Automaton, Automaton]:
    """The marking and the measuring automaton of ``rules``, once for each worker."""
    trees = [parse(pattern) for _, pattern, _ in rules]
    kept = [parse(keep or pattern) for _, pattern, keep in rules]
    starts = [_reversed(_without_optional_end(t)) for t in trees]
    return Automaton(starts, anchored=False), Automaton(trees + kept, anchored=True)


def find_spans(text: str, rules: tuple = RULES) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points, end exclusive) of each match, by start."""
    marking, measuring = compiled(rules)
    data = text.encode("utf-8", "surrogatepass")
    rows, first, state = marking.rows, marking.first_accepting, marking.start
    marks = []
    for back, byte in enumerate(reversed(data), 1):
        state = rows[state][byte]
        if state >= first:
            marks.append((back, state))
    if not marks:
        return []
    found = []
    free = [0] * len(rules)  # first byte that no earlier match of the rule has read
    for back, at in reversed(marks):
        start = len(data) - back
        for i in range(len(rules)):
            if marking.accepts[at] >> i & 1 and start >= free[i]:
                end, keep = _longest(measuring, data, start, i, i + len(rules))
                free[i] = end
                if keep:
                    found.append((start, i, end))
    if len(data) != len(text):
        found = _in_characters(data, found)
    return [(rules[i][0], start, end) for start, i, end in found]


def _longest(measuring: Automaton, data: bytes, start: int, rule: int, keep: int) -> tuple[int, bool]:
    state, end, kept = measuring.start, start, False
    rows, accepts, dead = measuring.rows, measuring.accepts, measuring.dead
    for at in range(start, len(data)):
        state = rows[state][data[at]]
        if state == dead:
            break
        if accepts[state] >> rule & 1:
            end, kept = at + 1, bool(accepts[state] >> keep & 1)
    return end, kept


def _in_characters(data: bytes, found: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    edges = sorted({x for start, _, end in found for x in (start, end)})
    sizes = [len(data[a:b].decode("utf-8", "surrogatepass")) for a, b in zip([0, *edges], edges)]
    place = dict(zip(edges, accumulate(sizes)))
    return [(place[start], i, place[end]) for start, i, end in found]


def with_secret_spans(docs: DataFrame, text: str = "text", rules: tuple = RULES) -> DataFrame:
    """``docs`` with ``secret_spans``, ordered by start, then by the rules' order.

    A null or empty text has none. Rows are neither dropped nor merged.
    """

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda t: [dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, rules)] if t else []
        )

    return docs.withColumn("secret_spans", spans(text))


def redact(docs: DataFrame, text: str = "text", mark: str = "[secret]", rules: tuple = RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        def clean(t: str | None) -> str | None:
            out, done = [], 0
            for _, start, end in find_spans(t, rules) if t else []:
                if start >= done:
                    out += [t[done:start], mark]
                done = max(done, end)
            return "".join([*out, t[done:]]) if out else t

        return texts.map(clean, na_action="ignore")

    return docs.withColumn(text, redacted(text))


def _listed(spans) -> F.Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    counts = [F.expr(f"CAST(size(filter(secret_spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in BASE_KINDS]
    return with_secret_spans(docs).select(
        "doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
