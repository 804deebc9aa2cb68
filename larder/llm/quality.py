"""Judge documents by rules whose results are kept as bits.

Every rule is evaluated once for each document and leaves one bit in a
ledger, next to the measurements it used. Policies name the rules that count.
Applying another policy, or asking what a policy would keep without one of
its rules, reads the ledger's bits and never the texts.
"""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

#: Rule and the condition under which a document fails it. Rules are only ever
#: appended, so that the bits of stored ledgers keep their meaning.
RULES = (
    ("too_few_words", "n_words < 10"),
    ("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    ("too_many_symbols", "10 * n_symbols > 3 * n_words"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    ("repeated_lines", "n_lines >= 4 AND 2 * n_dup_lines > n_lines"),
)
BASE_RULES = ("too_few_words", "repeated_passages")

#: Policies by version; a published version never changes.
POLICIES = {
    1: BASE_RULES,
    2: ("too_few_words", "repeated_passages", "too_many_symbols", "word_length", "repeated_lines"),
}
CURRENT_POLICY = 2

_white_space = re.compile(r"[\x20\x09-\x0D]+")
_symbols = re.compile(r"[#*$%&|<>]")


def measure(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES`` for one text; a null text has no words.

    ``n_repeat_words`` counts the words that lie in a run of five words found
    twice or more in the text, its first occurrence included.
    """
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    runs = list(zip(words, words[1:], words[2:], words[3:], words[4:]))
    n_repeat_words = 0
    if len(set(runs)) < len(runs):
        seen, covered = Counter(runs), 0  # words before `covered` are counted
        for at, run in enumerate(runs):
            if seen[run] > 1:
                n_repeat_words += at + 5 - max(at, covered)
                covered = at + 5
    lines = [line for line in text.split("\n") if _white_space.sub("", line)]
    return (
        len(words),
        len(_white_space.sub("", text)),
        len(_symbols.findall(text)),
        len(lines),
        len(lines) - len(set(lines)),
        n_repeat_words,
    )


def with_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed_rules``, bit *i* for rule *i*."""

    @F.pandas_udf(", ".join(f"{m} long" for m in MEASURES))
    def measures(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([measure(t) for t in texts], columns=list(MEASURES))

    failed = " | ".join(f"IF({fails}, {1 << i}L, 0L)" for i, (_, fails) in enumerate(RULES))
    kept = [c for c in docs.columns if c not in (*MEASURES, "failed_rules")]
    measured = docs.select(*kept, measures(text).alias("__measures"))
    names = {m: F.col("__measures")[m] for m in MEASURES}
    return measured.withColumns(names).withColumn("failed_rules", F.expr(failed)).drop("__measures")


def policy_mask(rules: tuple[str, ...]) -> int:
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in rules)


def passes(version: int = CURRENT_POLICY, failed_rules: str = "failed_rules"):
    """Whether a ledger row passes a policy."""
    return F.col(failed_rules).bitwiseAND(F.lit(policy_mask(POLICIES[version])).cast("long")) == 0


def policy_ablation(ledger: DataFrame, versions: tuple[int, ...] = tuple(POLICIES)) -> DataFrame:
    """What each policy keeps, and what it would keep without each of its rules.

    Returns policy, left_out (null: the whole policy), n_documents and n_kept.
    The ledger is reduced to one row for each pattern of failures first.
    """
    patterns = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    cases = [
        (version, left_out, policy_mask(tuple(r for r in POLICIES[version] if r != left_out)))
        for version in versions
        for left_out in (None, *POLICIES[version])
    ]
    outcomes = F.array(
        *(
            F.struct(
                F.lit(version).alias("policy"),
                F.lit(left_out).cast("string").alias("left_out"),
                (F.col("failed_rules").bitwiseAND(F.lit(mask).cast("long")) == 0).alias("kept"),
            )
            for version, left_out, mask in cases
        )
    )
    return (
        patterns.select("n", F.explode(outcomes).alias("case"))
        .groupBy("case.policy", "case.left_out")
        .agg(F.sum("n").alias("n_documents"), F.sum(F.when(F.col("case.kept"), F.col("n")).otherwise(0)).alias("n_kept"))
    )


def keep_good(docs: DataFrame, version: int = CURRENT_POLICY) -> DataFrame:
    """The rows of ``docs`` that pass a policy, with the columns of ``docs``."""
    judged = with_ledger(docs.select(F.struct("*").alias("row"), "text"))
    return judged.where(passes(version)).select("row.*")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ledger of every document, with the verdicts of the base rules and the current policy."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    base = policy_mask(BASE_RULES)
    return with_ledger(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (F.col("failed_rules").bitwiseAND(F.lit(base).cast("long")) != 0).alias("base_failed"),
        passes().alias("kept"),
        "failed_rules",
        F.lit(CURRENT_POLICY).alias("policy"),
    )
