"""Find and remove passages that several documents share.

Texts are cut where a rolling hash of the last bytes falls below a limit.
Cuts depend on nearby content alone, so an insertion moves only the cuts
around it and a shared passage is cut alike wherever it stands. What is looked
up in other documents are runs of neighbouring chunks as long as a passage, so
phrases that stand apart there never add up to one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 16  # bytes that decide about a cut; a power of two
MEAN_CHUNK = 24  # bytes between cuts, on average, with those that do not count
MIN_CHUNK = 16  # bytes; a cut that follows another one more closely does not count
MIN_PASSAGE = 120  # bytes; shorter shared passages are left alone

#: One random number for each byte value.
GEAR = np.random.Generator(np.random.PCG64(7)).integers(0, 2**32, 256, dtype=np.uint32)


def cuts(data: bytes) -> np.ndarray:
    """Where the chunks of ``data`` begin and end: 0, every cut, its length."""
    rolling = GEAR[np.frombuffer(data, np.uint8)]
    width = 1
    while width < WINDOW:  # sums over twice as many bytes, older ones shifted further
        rolling[width:] += rolling[:-width] << np.uint32(width)
        width *= 2
    # the oldest byte has been shifted by WINDOW - 1, so higher bits depend on all of the window
    mixed = rolling * np.uint32(0x9E3779B1)
    found = np.flatnonzero(mixed < 2**32 // MEAN_CHUNK) + 1
    found = found[found >= WINDOW]
    apart = found[np.diff(found, prepend=-MIN_CHUNK) >= MIN_CHUNK]
    return np.unique(np.concatenate([[0], apart, [len(data)]]))


def runs(data: bytes) -> list[tuple[int, int, int]]:
    """Start, end and signed 64-bit digest of runs of chunks of at least ``MIN_PASSAGE`` bytes.

    These are the shortest such run from each cut on and the shortest one up to
    each cut: with both, the runs inside a shared passage reach its first and
    its last cut.
    """
    edges = cuts(data)
    after = np.searchsorted(edges, edges + MIN_PASSAGE)
    before = np.searchsorted(edges, edges - MIN_PASSAGE, "right") - 1
    onward, back = after < len(edges), before >= 0
    found = set(zip(edges[onward].tolist(), edges[after[onward]].tolist()))
    found.update(zip(edges[before[back]].tolist(), edges[back].tolist()))
    ranges = sorted(found)
    digests = np.array([xxhash.xxh3_64_intdigest(data[a:b]) for a, b in ranges], np.uint64)
    return [(a, b, digest) for (a, b), digest in zip(ranges, digests.view(np.int64).tolist())]


def _passages(found: list[tuple[int, int, int]], shared: set[int]) -> list[tuple[int, int]]:
    """Byte ranges of the shared ones of ``found``, overlapping ones joined."""
    joined: list[tuple[int, int]] = []
    for start, end, digest in found:
        if digest in shared:
            if joined and start < joined[-1][1]:
                start, last = joined.pop()
                end = max(end, last)
            joined.append((start, end))
    return joined


def _characters(data: bytes, ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Byte ranges as ranges of code points, shrunk to whole ones."""
    starts = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80) if ranges else []
    place = lambda at: int(starts[at - 1]) if at else 0
    return [(place(a), place(b) - (b < len(data) and data[b] & 0xC0 == 0x80)) for a, b in ranges]


def shared_runs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Runs of chunks that texts of several ids contain, for each text that has them.

    Returns __id, __text (a digest), run, and whether the text's id is the
    lowest one that has the run.
    """

    @F.pandas_udf("array<long>")
    def digests(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: list({d for _, _, d in runs(t.encode())}))

    each = docs.where(F.col(text).isNotNull() & F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("__id"), F.hash(text).alias("__text"), F.explode(digests(text)).alias("run")
    )
    owners = (
        each.groupBy("run")
        .agg(F.min("__id").alias("owner"), F.max("__id").alias("last"))
        .where("owner < last")
        .select("run", "owner")
    )
    return each.join(owners, "run").select("__id", "__text", "run", (F.col("owner") == F.col("__id")).alias("first"))


def remove_shared_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with each shared passage kept in the document of the lowest id only.

    Adds ``passages``, the ranges (code points of the original text) of all
    shared passages, the kept ones included, and ``n_removed_chars``. Rows are
    kept as they are if their id or text is null, or if nothing in them is
    shared; repeated rows of one id do not count as several documents.
    """
    shared = (
        shared_runs(docs, doc_id, text)
        .groupBy("__id", "__text")
        .agg(
            F.collect_set("run").alias("__shared"),
            F.collect_set(F.when(~F.col("first"), F.col("run"))).alias("__elsewhere"),
        )
    )

    @F.pandas_udf("text string, passages array<struct<start:long,end:long>>, n_removed_chars long")
    def cleaned(texts: pd.Series, shared: pd.Series, elsewhere: pd.Series) -> pd.DataFrame:
        rows = []
        for t, known, other in zip(texts, shared, elsewhere):
            if t is None or known is None:
                rows.append((t, [], 0))
                continue
            data = t.encode()
            found = runs(data)
            ranges = _characters(data, _passages(found, set(known.tolist())))
            parts, done = [], 0
            for a, b in _characters(data, _passages(found, set(other.tolist()))):
                parts.append(t[done:a])
                done = b
            short = "".join([*parts, t[done:]])
            rows.append((short, [{"start": a, "end": b} for a, b in ranges], len(t) - len(short)))
        return pd.DataFrame(rows, columns=["text", "passages", "n_removed_chars"])

    kept = [c for c in docs.columns if c not in (text, "passages", "n_removed_chars")]
    same = F.col(f"d.{doc_id}").eqNullSafe(F.col("s.__id")) & (F.hash(F.col(f"d.{text}")) == F.col("s.__text"))
    return (
        docs.alias("d")
        .join(shared.alias("s"), same, "left")
        .select(*(F.col(f"d.{c}") for c in kept), cleaned(f"d.{text}", "__shared", "__elsewhere").alias("__new"))
        .select(*kept, F.col("__new.text").alias(text), "__new.passages", "__new.n_removed_chars")
    )


def documents_without_shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document, with passages that an earlier one has already taken out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_shared_passages(docs).select(
        "doc_id", (F.size("passages") > 0).alias("has_shared_passage"), "n_removed_chars", "passages", "text"
    )
