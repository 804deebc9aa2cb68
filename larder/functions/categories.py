"""Product categories from an ordered rule table.

A rule table has ``rule_no, match_kind, keyword, category``. A product name
gets the category of the lowest-numbered rule that matches its trimmed,
lower-cased text: ``null`` matches a missing name, ``prefix`` a name that
starts with the keyword, ``contains`` a name holding it anywhere (no word
boundaries, so ``steak`` holds ``tea``), and ``any`` every name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.text import clean_text, strip_space

MATCH_KINDS = ("null", "prefix", "contains", "any")


@dataclass(frozen=True)
class CategoryRule:
    rule_no: int
    match_kind: str
    keyword: str | None
    category: str


def load_rules(rules: DataFrame) -> list[CategoryRule]:
    """Read the ordered rule table, checking its match kinds.

    Rules are configuration that does not grow with the data; they become one
    CASE expression."""
    rows = rules.select("rule_no", "match_kind", "keyword", "category").collect()
    out = sorted(
        (CategoryRule(int(r.rule_no), r.match_kind, r.keyword, r.category) for r in rows),
        key=lambda r: r.rule_no,
    )
    for r in out:
        if r.match_kind not in MATCH_KINDS:
            raise ValueError(f"rule {r.rule_no}: unknown match_kind {r.match_kind!r}")
    return out


def classify_product(name: Column, rules: list[CategoryRule], key: Column | None = None) -> Column:
    """Category of the first matching rule; null when no rule matches.

    ``key`` may pass the already cleaned name (``clean_text(name)``); a CASE
    branch is evaluated lazily, so cleaning once up front avoids repeating
    the cleaning in every branch.
    """
    key = clean_text(name) if key is None else key
    expr = None
    for r in rules:
        if r.match_kind == "null":
            cond = name.isNull()
        elif r.match_kind in ("prefix", "contains") and r.keyword is None:
            continue  # a missing keyword matches no name
        elif r.match_kind == "prefix":
            cond = key.startswith(F.lit(r.keyword))
        elif r.match_kind == "contains":
            cond = key.contains(F.lit(r.keyword))
        else:
            cond = F.lit(True)
        expr = F.when(cond, F.lit(r.category)) if expr is None else expr.when(cond, F.lit(r.category))
    return expr if expr is not None else F.lit(None).cast("string")


def display_name(name: Column, marker: str = "$") -> Column:
    """Product name with one leading ``marker`` removed, then stripped.

    Only a marker in the very first position is removed, so a name with white
    space before ``$`` keeps its ``$``. Case is kept.
    """
    return strip_space(F.regexp_replace(name, "^" + "\\" + marker, ""))
