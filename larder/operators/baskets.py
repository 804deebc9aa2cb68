"""Products that are bought together.

A receipt is one shop and document number, and holds a set of products: names
are compared trimmed and lower-cased, and repeated lines or overlapping exports
do not count again.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.text import clean_text
from larder.operators.joins import materialize
from larder.operators.scan import bring_together

RECEIPT = ["shop_code", "document_number"]
BLOCK_ROWS = 1 << 16  # products on receipts that are compared at once, about
BUCKET_PRODUCTS = 512  # products of a shop that are compared at once, about

PAIRS = "shop_code string, product_a string, product_b string, documents long"


def receipt_products(sales: DataFrame) -> DataFrame:
    """The distinct products of every receipt; lines without a document or product are left out."""
    known = sales.where(F.col("document_number").isNotNull() & F.col("product_name").isNotNull())
    rows = known.select(*RECEIPT, clean_text(F.col("product_name")).alias("product"))
    return bring_together(rows, *RECEIPT).distinct()


def _shared_receipts(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs of products of one tile with the number of receipts that hold both.

    Each product has a bit for every receipt of the tile; the bits of two
    products are intersected and counted.
    """
    shop, low, high = rows["shop_code"].iloc[0], rows["low"].iloc[0], rows["high"].iloc[0]
    receipts, _ = pd.factorize(rows["document_number"])
    places, products = pd.factorize(rows["product"])
    buckets = np.empty(len(products), np.int64)
    buckets[places] = rows["bucket"]
    held = np.zeros((len(products), -(-(receipts.max() + 1) // 64) * 64), bool)
    held[places, receipts] = True
    bits = np.packbits(held, axis=1).view(np.uint64)
    pairs = []
    for i in np.flatnonzero(buckets == low):
        others = np.flatnonzero(buckets == high)
        others = others[others > i] if low == high else others
        shared = np.bitwise_count(bits[i] & bits[others]).sum(axis=1, dtype=np.int64)
        for j in np.flatnonzero(shared):
            pairs.append((shop, *sorted((products[i], products[others[j]])), int(shared[j])))
    return pd.DataFrame(pairs, columns=["shop_code", "product_a", "product_b", "documents"], dtype=object)


def product_pair_counts(
    sales: DataFrame, block_rows: int = BLOCK_ROWS, bucket_products: int = BUCKET_PRODUCTS
) -> DataFrame:
    """For every two products of a shop, the number of receipts that hold both.

    A shop's receipts are dealt into blocks and its products into buckets. Each
    tile of one block and two buckets is a task of its own, so neither a large
    shop nor a receipt with thousands of products is compared in one place, and
    a pair leaves a tile once, however many receipts share it. The result does
    not depend on the sizes.
    """
    rows = materialize(receipt_products(sales), "receipts")
    sizes = rows.groupBy("shop_code").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks"),
        F.ceil(F.approx_count_distinct("product") / bucket_products).alias("buckets"),
    )
    dealt = rows.join(sizes, "shop_code").select(
        *RECEIPT,
        "product",
        F.pmod(F.xxhash64("document_number"), "blocks").alias("block"),
        F.pmod(F.xxhash64("product"), "buckets").alias("bucket"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("buckets") - 1)).alias("other"),
    )
    tiles = dealt.withColumns({"low": F.least("bucket", "other"), "high": F.greatest("bucket", "other")})
    pairs = tiles.groupBy("shop_code", "block", "low", "high").applyInPandas(_shared_receipts, PAIRS)
    return pairs.groupBy("shop_code", "product_a", "product_b").agg(F.sum("documents").alias("documents"))


def basket_rules(sales: DataFrame, min_support: str = "0.001", min_confidence: str = "0.1") -> DataFrame:
    """Which products draw another onto the same receipt, across all shops.

    A set of products is frequent if at least ``min_support`` of all receipts
    hold it. Each frequent set gives a rule for each of its products: of the
    receipts with the other products (the antecedent), at least
    ``min_confidence`` also have it (the consequent). Both limits are decimal
    text and compared exactly. ``lift`` is the confidence divided by the share
    of all receipts that hold the consequent.
    """
    support, confidence = Fraction(Decimal(min_support)), Fraction(Decimal(min_confidence))
    receipts = materialize(receipt_products(sales).groupBy(*RECEIPT).agg(F.collect_set("product").alias("items")), "baskets")
    n = receipts.count()
    least = max(1, -(-n * support.numerator // support.denominator))
    # Half a receipt below the limit, so that rounding cannot move it.
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / max(n, 1), minConfidence=1.0).fit(receipts)
    sets = materialize(model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("documents")), "sets")
    rules = sets.where(F.size("items") > 1).select("items", "documents", F.explode("items").alias("consequent"))
    rules = rules.withColumn("antecedent", F.array_remove("items", F.col("consequent")))
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("documents").alias("antecedent_documents"))
    singles = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("consequent"), F.col("documents").alias("with_consequent"))
    kept = F.col("documents") * confidence.denominator >= F.col("antecedent_documents") * confidence.numerator
    share = F.col("documents") / F.col("antecedent_documents")
    return (
        rules.join(antecedents, "antecedent")
        .join(singles, "consequent")
        .where(kept)
        .select(
            "antecedent",
            "consequent",
            "documents",
            "antecedent_documents",
            share.alias("confidence"),
            (share / (F.col("with_consequent") / F.lit(n))).alias("lift"),
        )
    )
