"""Find rows that are nearly as close to an anchor as its own kind, but of another label.

Vectors are compared by inner products of whole numbers. To multiply fewer
times, the components of several candidates are raised above zero and packed
into separate bit fields of one wide number. One multiplication for each
component of an anchor then serves all of them, and the fields of the sum are
their exact products.

Anchors are taken in blocks of a bounded size. Each block is sent to all tasks,
which read every row and keep only the best few for each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.operators.joins import materialize

POSITIVES, NEGATIVES = 5, 3
BAND = (50, 95)  # percent of the positive's score that a negative may have
STEPS = 256  # whole numbers to which components from 0 to 1 are mapped
BLOCK_COMPONENTS = 1 << 22  # of the anchors that are sent to all tasks at once
TILE = 256  # anchors that are compared with a batch of rows at once
EXACT_BITS = 53  # of a whole number that a double holds exactly

NONE = np.iinfo(np.int64).min


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, with one row for each anchor.

    Sums too wide for a double are taken in whole numbers of any length. A
    product that does not fit 64 bits is an error.
    """
    if not anchors.size or not candidates.size:
        return np.zeros((len(anchors), len(candidates)), np.int64)
    low_a, low_c = int(anchors.min()), int(candidates.min())
    greatest = anchors.shape[1] * (int(anchors.max()) - low_a) * (int(candidates.max()) - low_c)
    width = max(1, greatest.bit_length())
    whole, number, fields = (np.int64, np.float64, EXACT_BITS // width) if width <= EXACT_BITS else (object, object, 1)
    anchors, candidates = anchors.astype(whole), candidates.astype(whole)
    raised = anchors - low_a
    packed = np.zeros((-(-len(candidates) // fields), anchors.shape[1]), whole)
    for field in range(fields):
        part = candidates[field::fields] - low_c
        packed[: len(part)] += part * 2 ** (field * width)
    sums = (raised.astype(number) @ packed.astype(number).T).astype(whole)
    products = np.empty((len(anchors), len(candidates)), whole)
    for field in range(fields):
        unpacked = products[:, field::fields]
        unpacked[:] = sums[:, : unpacked.shape[1]] // 2 ** (field * width) % 2**width
    products += low_c * raised.sum(axis=1)[:, None] + low_a * candidates.sum(axis=1)[None, :]
    return products.astype(np.int64)


def _in_steps(vectors: pd.Series, size: int) -> np.ndarray:
    """Components as whole numbers of steps; shorter vectors end in zeros."""
    steps = np.zeros((len(vectors), size))
    for row, vector in zip(steps, vectors):
        row[: len(vector)] = vector
    steps = np.floor(STEPS * steps)
    return steps.astype(np.int64 if np.abs(steps).max(initial=0) < 2**62 else object)


def _share(scores: np.ndarray, percent: int) -> np.ndarray:
    """``scores * percent / 100`` rounded down, without a product that may not fit."""
    return scores // 100 * percent + scores % 100 * percent // 100


class _Best:
    """The best few rows for each place: those of higher scores, then of smaller ids."""

    def __init__(self, places: int, size: int):
        self.size = size
        self.rows = pd.DataFrame({"place": [], "score": [], "id": []}, dtype=np.int64)
        self.least = np.full(places, NONE)  # scores below these are not among the best

    def offer(self, places: np.ndarray, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        allowed &= scores >= self.least[places][:, None]
        if scores.shape[1] > self.size and np.count_nonzero(allowed) > 8 * self.size * len(places):
            ranked = np.partition(np.where(allowed, scores, NONE), -self.size, axis=1)
            allowed &= scores >= ranked[:, -self.size][:, None]
        row, column = np.nonzero(allowed)
        if not len(row):
            return
        new = pd.DataFrame({"place": places[row], "score": scores[row, column], "id": ids[column]})
        rows = pd.concat([self.rows, new]).sort_values(["place", "score", "id"], ascending=[True, False, True])
        rank = rows.groupby("place").cumcount()
        self.rows = rows[rank < self.size]
        full = rows[rank == self.size - 1]
        self.least[full["place"]] = full["score"]


def _search(rows: DataFrame, places: int, size: int, offer: Callable[[_Best, pd.DataFrame], None]) -> DataFrame:
    """The best ``size`` rows for each place, as place, rank, id and score.

    ``offer`` is given each batch of rows. A task keeps no more than the best
    few for each place, and Spark joins what the tasks have kept.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = _Best(places, size)
        for batch in batches:
            offer(best, batch)
        yield best.rows

    order = Window.partitionBy("place").orderBy(F.desc("score"), "id")
    kept = rows.mapInPandas(search, "place long, score long, id long")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def _negatives(rows: DataFrame, anchors: pd.DataFrame, size: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark = rows.sparkSession
    ids, labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
    block = spark.sparkContext.broadcast((ids, labels, _in_steps(anchors["vector"], size)))

    def tiles(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Places of some anchors, their products with the batch, and which labels agree."""
        ids, labels, vectors = block.value
        candidates = _in_steps(batch["vector"], size)
        for start in range(0, len(ids), TILE):
            places = np.arange(start, min(start + TILE, len(ids)))
            alike = labels[places][:, None] == batch["label"].to_numpy()[None, :]
            yield places, packed_products(vectors[places], candidates), alike

    def offer_positives(best: _Best, batch: pd.DataFrame) -> None:
        candidates = batch["id"].to_numpy()
        for places, scores, alike in tiles(batch):
            best.offer(places, scores, candidates, alike & (block.value[0][places][:, None] != candidates[None, :]))

    positives = _search(rows, len(ids), POSITIVES, offer_positives).toPandas()  # a few for each anchor of the block
    wanted = np.full((POSITIVES, len(ids)), NONE)
    wanted[positives["rank"] - 1, positives["place"]] = positives["score"]
    targets = spark.sparkContext.broadcast(wanted)

    def offer_negatives(best: _Best, batch: pd.DataFrame) -> None:
        for places, scores, alike in tiles(batch):
            for rank, of_rank in enumerate(targets.value):
                score = of_rank[places]
                low, high = -_share(-score, BAND[0]), _share(score, BAND[1])
                allowed = ~alike & (scores >= low[:, None]) & (scores <= high[:, None]) & (score != NONE)[:, None]
                best.offer(places * POSITIVES + rank, scores, batch["id"].to_numpy(), allowed)

    pairs = pd.DataFrame(
        {
            "place": positives["place"] * POSITIVES + positives["rank"] - 1,
            "anchor_id": ids[positives["place"]],
            "positive_id": positives["id"],
            "positive_score": positives["score"],
        }
    )
    schema = "place long, anchor_id long, positive_id long, positive_score long"
    found = _search(rows, len(ids) * POSITIVES, NEGATIVES, offer_negatives)
    return materialize(found.join(spark.createDataFrame(pairs, schema), "place"), "negatives").select(
        "anchor_id",
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def mine_hard_negatives(
    rows: DataFrame, is_anchor: Column, row_id: str = "vec_id", vector: str = "embedding", label: str = "label"
) -> DataFrame:
    """For each anchor and each of its positives, the first few hard negatives.

    A row's score is its inner product with the anchor, both in whole steps.
    The positives are the ``POSITIVES`` rows of the anchor's label with the
    highest scores. Negatives have other labels and scores within ``BAND``
    percent of the positive's; the ``NEGATIVES`` highest are returned. Of equal
    scores the smaller id comes first.

    Rows without an id or label, or whose vector is null or has a null or
    non-finite component, take no part. Shorter vectors are taken to end in
    zeros. Rows that share the anchor's id are not its positives, and an anchor
    that is given twice is answered twice.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.select(
        F.col(row_id).cast("long").alias("id"),
        F.col(label).cast("long").alias("label"),
        F.when(finite, F.col(vector).cast("array<double>")).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    known = materialize(known.dropna(), "vectors")
    anchors = known.where("is_anchor")
    sizes = known.agg(F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("components")).first()
    blocks = -(-sizes["anchors"] * (sizes["components"] or 0) // BLOCK_COMPONENTS) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    found = (
        _negatives(known, anchors.where(block == i).select("id", "label", "vector").toArrow().to_pandas(), sizes["components"] or 0)
        for i in range(blocks)
    )
    return reduce(DataFrame.unionByName, found)
