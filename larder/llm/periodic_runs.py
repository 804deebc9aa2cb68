"""Find stretches of text in which the same words come again and again.

A run is a stretch of words that equals itself moved by a few words, its
period, and that no neighbouring word extends. Runs of at least four periods
and six words are found exactly.

Short periods are found by comparing the text with itself at each distance.
Longer ones are found by scale. At the scale of periods from P to 2P, every
passage of 2P words has a digest, and those digests are kept that are the least
of some P neighbours. Within a run, what is least comes again one period later:
two neighbouring equal ones give a place and a distance, from which the words
themselves are compared in both directions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 6, 4
FIRST_SCALE = 8  # shorter periods are compared directly; a power of two
GROUP_BYTES = 1 << 21  # of short texts that are searched together

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return x ^ (x >> np.uint64(28))


def _extremes(values: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours; the width is a power of two."""
    step = 1
    while step < width:
        values = extreme(values[:-step], values[step:])
        step *= 2
    return values


def _shared(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values two arrays share."""
    done, step, size = 0, 64, min(len(a), len(b))
    while done < size:
        differ = a[done : min(done + step, size)] != b[done : min(done + step, size)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + len(differ), 2 * step
    return size


def _runs_at_distance(words: np.ndarray, period: int) -> np.ndarray:
    """Start and length of every maximal stretch that repeats after ``period`` words."""
    equal = np.zeros(len(words) - period + 2, np.int8)
    equal[1:-1] = words[:-period] == words[period:]
    edges = np.flatnonzero(np.diff(equal))
    return np.stack([edges[::2], edges[1::2] - edges[::2] + period], axis=1)


def _seeds(digests: np.ndarray, scale: int) -> np.ndarray:
    """Distance and place of neighbouring equal minima that are ``scale`` to twice as many words apart."""
    least = np.pad(_extremes(digests, scale, np.minimum), scale - 1)
    kept = np.flatnonzero(_extremes(least, scale, np.maximum) == digests)
    kept = kept[np.argsort(digests[kept], kind="stable")]
    apart = np.diff(kept)
    near = (digests[kept[1:]] == digests[kept[:-1]]) & (apart >= scale) & (apart < 2 * scale)
    seeds = np.stack([apart[near], kept[:-1][near]], axis=1)
    return seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))]


def find_runs(words: np.ndarray, longest: list[int]) -> np.ndarray:
    """Start, length and period of the runs in ``words``, in that order.

    ``words`` holds texts as numbers, equal for equal words, each text followed
    by a number of its own. ``longest`` are the lengths of the texts, which
    must not increase.
    """
    found = [np.empty((0, 3), np.int64)]

    def keep(stretches: np.ndarray, period: int) -> None:
        long = stretches[stretches[:, 1] >= max(LEAST_WORDS, LEAST_PERIODS * period)]
        found.append(np.insert(long, 2, period, axis=1))

    for period in range(1, min(FIRST_SCALE, len(words))):
        keep(_runs_at_distance(words, period), period)
    ends = np.cumsum(np.array(longest, np.int64) + 1)
    digests, size, scale = _mixed(words.astype(np.uint64) + np.uint64(1)), 1, FIRST_SCALE
    while longest and LEAST_PERIODS * scale <= longest[0]:
        end = ends[np.searchsorted(-np.array(longest), -LEAST_PERIODS * scale, side="right") - 1]
        digests = digests[:end]
        while size < 2 * scale:
            digests = _mixed(digests[:-size] * np.uint64(0x9E3779B97F4A7C15) + digests[size:])
            size *= 2
        last, reached = 0, 0
        for period, at in _seeds(digests, scale).tolist():
            if period == last and at < reached:
                continue
            after = _shared(words[at:], words[at + period :])
            before = _shared(words[:at][::-1], words[: at + period][::-1])
            keep(np.array([[at - before, before + after + period]]), period)
            last, reached = period, at + after
        scale *= 2
    runs = np.concatenate(found)
    # A run repeats after twice its period too; of those the least comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _grouped(texts: list[bytes]) -> Iterator[list[int]]:
    """Places of texts, the longest first, in groups of about ``GROUP_BYTES``."""
    group, size = [], 0
    for i in sorted(range(len(texts)), key=lambda i: len(texts[i]), reverse=True):
        if group and size + len(texts[i]) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(i)
        size += len(texts[i])
    if group:
        yield group


def runs_of_texts(texts: list[bytes]) -> list[tuple[np.ndarray, bytes]]:
    """For every text its runs, and its words without those that only repeat a run's first period."""
    results: list[tuple[np.ndarray, bytes]] = [(np.empty((0, 3), np.int64), b"")] * len(texts)
    for group in _grouped(texts):
        split = sorted(((texts[i].split(), i) for i in group), key=lambda s: len(s[0]), reverse=True)
        numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        sizes = [len(words) for words, _ in split]
        ends = np.cumsum(np.array(sizes) + 1)
        joined = np.empty(ends[-1], np.int64)
        for (words, _), end in zip(split, ends.tolist()):
            joined[end - 1 - len(words) : end - 1] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        joined[ends - 1] = len(numbers) + np.arange(len(ends))
        runs = find_runs(joined, sizes)
        limits = np.searchsorted(runs[:, 0], ends).tolist()
        first = 0
        for (words, i), end, last in zip(split, ends.tolist(), limits):
            own = runs[first:last] - [end - 1 - len(words), 0, 0]
            repeated = np.zeros(len(words) + 1, np.int64)
            np.add.at(repeated, own[:, 0] + own[:, 2], 1)
            np.add.at(repeated, own[:, 0] + own[:, 1], -1)
            if len(own):
                words = [w for w, inside in zip(words, np.cumsum(repeated).tolist()) if not inside]
            results[i] = (own, b" ".join(words))
            first = last
    return results


def with_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the ``runs`` of each text and its ``collapsed`` words.

    ``runs`` lists start, length and period in words from 0, by start and then
    period. ``collapsed`` has the words, one blank between them, of which each
    run keeps only its first period. A null or blank text has no runs and
    collapses to an empty one. Columns of these names are replaced.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def searched(texts: pd.Series) -> pd.DataFrame:
        results = runs_of_texts([(t or "").encode("utf-8", "surrogatepass") for t in texts])
        names = ("start", "length", "period")
        return pd.DataFrame(
            {
                "runs": [[dict(zip(names, run)) for run in runs.tolist()] for runs, _ in results],
                "collapsed": [collapsed.decode("utf-8", "surrogatepass") for _, collapsed in results],
            }
        )

    kept = [c for c in docs.columns if c not in ("runs", "collapsed")]
    return docs.select(*kept, searched(text).alias("__searched")).select(*kept, "__searched.*")


def run_digests(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every document its longest run and digests of all runs and of the collapsed words.

    Of equally long runs the first is given, then the one of the shorter
    period. Without runs, its columns are null.
    """
    found = with_periodic_runs(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")))
    longest = F.array_max(
        F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period")))
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
