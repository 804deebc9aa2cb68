"""Deal documents into shards of nearly equal size by a histogram sort.

Documents are ordered by a digest of their text, so equal texts are
neighbours. The boundaries between shards are found by counting the exact
bytes below candidate keys: each round splits the ranges that still hold a
boundary into finer ones, until every boundary lies close enough to its
target. Only then are documents exchanged, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.operators.joins import materialize

KEY_BITS = 60
ROUND_BITS = 12  # each round cuts a range into 4,096
TOLERANCE = 0.001  # of a shard's bytes, by which a boundary may miss its target
SLOT_PARTS_BITS = 10  # a shard's slots are numbered in 1,024 parts at once


def order_key(text: Column, spread: Column) -> Column:
    """A key of ``KEY_BITS`` bits: 36 of the text's digest, then 24 of ``spread``'s.

    Equal texts share the leading bits; the trailing ones let a boundary fall
    between copies of a text that would overfill a shard.
    """
    leading = F.shiftrightunsigned(F.xxhash64(text), 64 - (KEY_BITS - 24))
    return F.shiftleft(leading, 24).bitwiseOR(F.shiftrightunsigned(F.xxhash64(spread), 40))


def boundaries(keyed: DataFrame, shards: int, key: str = "key", size: str = "size") -> list[int]:
    """The first key of each shard but the first.

    Each round reads one histogram of at most ``shards * 4096`` rows.
    """
    shift = KEY_BITS - ROUND_BITS
    opened = {0: 0}  # range of keys (by its leading bits) that holds boundaries: bytes below it
    targets: dict[int, float] = {}
    found: dict[int, int] = {}
    while True:
        cell = F.shiftrightunsigned(key, shift)
        inside = F.lit(True) if not targets else F.shiftrightunsigned(key, shift + ROUND_BITS).isin(*opened)
        counted = keyed.where(inside).groupBy(cell.alias("cell")).agg(F.sum(size).alias("bytes")).collect()
        sizes: dict[int, list[tuple[int, int]]] = {}
        for row in sorted(counted):
            sizes.setdefault(row["cell"] >> ROUND_BITS if targets else 0, []).append((row["cell"], row["bytes"]))
        if not targets:
            total = sum(row["bytes"] for row in counted)
            targets = {s: total * s / shards for s in range(1, shards)}
            holder = dict.fromkeys(targets, 0)
        near = TOLERANCE * total / shards
        refined = {}
        for shard, target in targets.items():
            if shard in found:
                continue
            below = opened[holder[shard]]
            for at, held in sizes.get(holder[shard], []):
                if below + held >= target:
                    break
                below += held
            else:
                found[shard] = (holder[shard] + 1) << (shift + ROUND_BITS)
                continue
            if target - below <= near or shift == 0:
                found[shard] = at << shift
            elif below + held - target <= near:
                found[shard] = (at + 1) << shift
            else:
                holder[shard] = at
                refined[at] = below
        if not refined:
            return [found[s] for s in range(1, shards)]
        opened, shift = refined, shift - ROUND_BITS


def deal_by_bytes(docs: DataFrame, shards: int = 16, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The size, ``text_crc32``, shard and slot of every row of ``docs``.

    A row's size is the bytes of its text and one more; a null text has none.
    Shards hold nearly equal sums of sizes. Slots number a shard's rows from 0
    without gaps. Equal texts lie in one shard unless a boundary has to fall
    between them.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = materialize(
        docs.select(
            F.col(doc_id).alias("doc_id"),
            (F.octet_length(content) + 1).cast("long").alias("size"),
            F.crc32(content.cast("binary")).alias("text_crc32"),
            order_key(content, F.col(doc_id)).alias("key"),
        ),
        "shards",
    )
    shard = sum((F.when(F.col("key") >= key, 1).otherwise(0) for key in boundaries(keyed, shards)), F.lit(0))
    part = F.shiftrightunsigned(F.col("key").bitwiseAND((1 << 24) - 1), 24 - SLOT_PARTS_BITS)
    dealt = keyed.withColumns({"shard": shard.cast("int"), "part": part})
    offsets = (
        dealt.groupBy("shard", "part")
        .agg(F.count("*").alias("rows"))
        .select("shard", "part", (F.sum("rows").over(Window.partitionBy("shard").orderBy("part")) - F.col("rows")).alias("before"))
    )
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "doc_id", "text_crc32"))
    return (
        dealt.withColumn("place", place)
        .join(F.broadcast(offsets), ["shard", "part"])  # at most 1,024 rows for each shard
        .select("doc_id", "size", "text_crc32", "shard", (F.col("before") + F.col("place") - 1).alias("slot"))
    )


def sharded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every document in 16 shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return deal_by_bytes(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
