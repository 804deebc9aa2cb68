"""Remove lines that many sites share, such as licence notes and menus.

A line's spread is the number of distinct sites it is found on, where all texts
with the same lines count as found on one site: a text that many sites have
copied does not make its lines common. The spread is
estimated with HyperLogLog sketches, which merge in any order and stay small
on lines that occur everywhere; only lines whose estimate is close to the
threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SITES = 10  # distinct sites from which a line counts as boilerplate
SKETCH_BITS = 10  # 1,024 registers: a relative error of about 3 percent
MARGIN = 0.15  # estimates this close to the threshold, relative to it, are counted exactly


def _lines(text) -> F.Column:
    """Digests of the distinct lines that hold more than white space."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
    return F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))


def common_lines(docs: DataFrame, site: str, text: str = "text", min_sites: int = MIN_SITES) -> DataFrame:
    """Digests (``line``) of the lines found on at least ``min_sites`` distinct sites.

    Texts with the same lines count for the first of their sites only. Rows
    without a site or a text have no part in it. Digests have 64 bits:
    another line is only ever mistaken for one of the few common ones.
    """
    texts = (
        docs.where(F.col(site).isNotNull() & F.col(text).isNotNull())
        .select(F.col(site).cast("string").alias("site"), _lines(F.col(text)).alias("lines"))
        .groupBy(F.xxhash64("lines"))
        .agg(F.min("site").alias("site"), F.first("lines").alias("lines"))
    )
    lines = texts.select("site", F.explode("lines").alias("line"))
    spread = lines.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites")
    )
    low, high = min_sites * (1 - MARGIN), min_sites * (1 + MARGIN)
    near = spread.where(F.col("sites").between(low, high)).select("line")
    exact = (
        lines.join(near, "line", "left_semi")
        .distinct()
        .groupBy("line")
        .count()
        .where(F.col("count") >= min_sites)
        .select("line")
    )
    return spread.where(F.col("sites") > high).select("line").unionByName(exact)


def remove_common_lines(
    docs: DataFrame, site: str = "source", text: str = "text", min_sites: int = MIN_SITES
) -> DataFrame:
    """``docs`` without the lines that ``common_lines`` finds, and ``n_removed_lines``.

    Every row stays, and common lines go whatever their share of a text; one
    that has no others becomes empty. A null text stays null.
    """
    keys = {"__key": F.xxhash64(text), "__check": F.xxhash64(F.lit(1), text)}
    docs = docs.drop("n_removed_lines").withColumns(keys)
    found = (
        docs.where(F.col(text).isNotNull())
        .select(*keys, F.explode(_lines(F.col(text))).alias("line"))
        .join(common_lines(docs, site, text, min_sites), "line", "left_semi")
        .distinct()
        .groupBy(*keys)
        .agg(F.collect_list("line").alias("__common"))
    )
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("__common", F.xxhash64(line)), F.lit(False)))
    joined = docs.join(found, [*keys], "left").withColumn("__kept", F.when(F.col("__common").isNotNull(), kept))
    removed = F.when(F.col("__kept").isNotNull(), F.size(lines) - F.size("__kept"))
    return joined.withColumns(
        {
            text: F.coalesce(F.array_join("__kept", "\n"), F.col(text)),
            "n_removed_lines": F.coalesce(removed, F.lit(0)).cast("long"),
        }
    ).drop(*keys, "__common", "__kept")


def documents_without_common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source shares with many others."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text")
    return remove_common_lines(docs)
