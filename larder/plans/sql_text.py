"""Building blocks for the reference SQL of the jobs (DuckDB dialect).

The reference SQL states what a job returns over the raw tables, written
plainly with windows and range joins; tests run it in DuckDB and compare it
with the Spark jobs. These helpers spell the shared parsing rules once.
"""

from __future__ import annotations

from larder.functions.text import WHITE_SPACE

WS = "'" + WHITE_SPACE + "'"
NUMBER_RE = r"'[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def num(x: str) -> str:
    t = strip(x)
    return f"(CASE WHEN regexp_full_match({t}, {NUMBER_RE}) THEN TRY_CAST({t} AS DECIMAL(18,4)) END)"


def money(x: str) -> str:
    return num(f"regexp_replace({x}, '[$,]', '', 'g')")


def date(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN TRY_CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN TRY_CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"
    )


def clean(x: str) -> str:
    return f"lower({strip(x)})"


def week(x: str) -> str:
    return f"CAST(date_trunc('week', {x}) AS DATE)"


def month(x: str) -> str:
    return f"CAST(date_trunc('month', {x}) AS DATE)"


def dec(x: str) -> str:
    return f"CAST({x} AS DECIMAL(18,4))"
