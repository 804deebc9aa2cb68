"""Group documents whose sets of word shingles have a high Jaccard similarity.

Each set of shingles is hashed into a sketch in which every shingle flips one
bit. The bits in which two sketches differ are at most as many as the shingles
that only one of the sets has, and similar sets have few of those. So if the
sketch is cut into more segments than that, two similar sets agree on a whole
segment. Sets of similar size that share a segment are candidates; short
sketches rule most of them out, and texts decide about the rest.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.operators.joins import materialize

WORDS = 5  # in a shingle
PERCENT = 75  # least similarity of linked documents
SKETCH_LONGS = 16  # of 64 bits, in the short sketches
COMMON = 20  # documents beyond which a segment counts as common
MAX_COMMON = 200_000  # common segments that are told apart; bounds what is broadcast
MISS = 1e-12  # chance that segments left out of the join would have been the only shared ones
FILTER_BITS = 2**26  # of the filter that keeps texts without candidates in place; 8 MB are broadcast

PROFILE = "n_shingles long, set_id long, sketch array<long>, segments array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """64-bit values spread evenly over all 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit digests of the text's shingles.

    A shingle is a run of ``WORDS`` words, A to Z taken as a to z. A shorter
    text has one shingle, and one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if len(words) < WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    digests = np.array(list(map(xxhash.xxh3_64_intdigest, words)), np.uint64)
    runs = np.zeros(len(words) - WORDS + 1, np.uint64)
    for i in range(WORDS):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + digests[i : i + len(runs)]
    return np.unique(_mixed(runs))


def segments(found: np.ndarray, common: np.ndarray, deeper: int = 1, miss: float = MISS) -> np.ndarray:
    """The segments by which a set of shingles is looked up.

    The full sketch has 2**32 bits in each segment, so a segment is known by
    the exclusive or of the shingles in it. Segments are ranked alike for all
    sets: rare ones first, then ``common`` ones, then those without any bit.
    Similar sets differ in at most ``apart`` segments, so they share one of
    the first ``apart + 1``. Fewer suffice if so many rare ones are shared
    that missing them all has a chance below ``miss``; with 0 all are taken.

    Sizes are cut into bands by powers of 4, each with its own number of
    segments; a set near the top of its band is looked up in the next one too.
    """
    size = len(found)
    if not size:
        return np.empty(0, np.int64)
    apart = size * (100 - PERCENT) // PERCENT
    band = max(0, math.ceil(math.log(size, 4) - 1e-9))
    bands = [band] if (size + apart) <= 4**band else [band, band + 1]
    keys = []
    for b in bands:
        count = max(64, 4**b // 2)
        places = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(places, prepend=np.uint64(count)))
        salt = np.uint64(b << 40)
        held = np.sort(_mixed(np.bitwise_xor.reduceat(found, starts) ^ _mixed(places[starts] + salt)))
        is_common = np.isin(held, common, assume_unique=True) if len(common) else np.zeros(len(held), bool)
        rare = int(len(held) - is_common.sum())
        shared = len(held) * math.exp(-apart / count) - (len(held) - rare)  # rare ones that similar sets share
        needed = apart + 1
        if miss and 0 < shared < rare:
            needed = min(needed, math.ceil(math.log(miss) / math.log1p(-shared / (2 * rare - shared))))
        needed *= deeper
        ranked = np.concatenate([held[~is_common], held[is_common]])[:needed]
        if len(ranked) < min(needed, apart + 1):
            empty = np.setdiff1d(np.arange(count, dtype=np.uint64), places[starts])[: apart + 1 - len(ranked)]
            ranked = np.concatenate([ranked, _mixed(~(empty + salt))])
        keys.append(ranked)
    return np.concatenate(keys).view(np.int64)


def sketch(found: np.ndarray) -> np.ndarray:
    """``SKETCH_LONGS`` times 64 bits; each shingle flips one."""
    bits = np.bincount((found % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


@lru_cache(maxsize=256)
def _remembered(text: str) -> np.ndarray:
    return shingles(text)


def similar(a: str, b: str) -> bool:
    x, y = _remembered(a), _remembered(b)
    both = len(np.intersect1d(x, y, assume_unique=True))
    return bool(both) and 100 * both >= PERCENT * (len(x) + len(y) - both)


def _common_segments(docs: DataFrame, text: str) -> np.ndarray:
    """Segments that more than ``COMMON`` documents have, the most frequent first.

    They only change the order of segments, never what is found, so any
    further ones may go unnoticed. Twice as many segments are counted as are
    looked up, for common ones are replaced by later ones.
    """

    @F.pandas_udf("array<long>")
    def deep(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: segments(shingles(t), np.empty(0, np.uint64), deeper=2))

    counted = docs.select(F.explode(deep(text)).alias("segment")).groupBy("segment").count()
    top = counted.where(F.col("count") > COMMON).orderBy(F.desc("count"), "segment").limit(MAX_COMMON)
    return np.sort(top.select("segment").toPandas()["segment"].to_numpy(np.int64).view(np.uint64))


def _profiles(docs: DataFrame, doc_id: str, text: str, miss: float) -> DataFrame:
    """Size, digest, short sketch and looked-up segments of every row's set of shingles."""
    common = docs.sparkSession.sparkContext.broadcast(_common_segments(docs, text))

    @F.pandas_udf(PROFILE)
    def profile(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            found = shingles(t)
            digest = np.uint64(xxhash.xxh3_64_intdigest(found.tobytes())).view(np.int64)
            rows.append((len(found), digest, sketch(found), segments(found, common.value, miss=miss)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "sketch", "segments"])

    profiles = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_id"), profile(text).alias("profile")
    )
    return materialize(profiles.select("doc_id", "text_id", "profile.*"), "profiles")


def _side(frame: DataFrame, side: str, keep: str = "") -> DataFrame:
    """``frame`` as one side of pairs: its set as ``side``, other columns with that prefix."""
    names = {c: side if c == "set_id" else c if c == keep else f"{side}_{c}" for c in frame.columns}
    return frame.select(*(F.col(c).alias(name) for c, name in names.items()))


def _likely() -> Column:
    """Whether sizes and short sketches allow the sets of a pair to be similar."""
    smaller, larger = (f("a_n_shingles", "b_n_shingles") for f in (F.least, F.greatest))
    bits = sum(F.bit_count(F.col("a_sketch")[i].bitwiseXOR(F.col("b_sketch")[i])) for i in range(SKETCH_LONGS))
    return (100 * smaller >= PERCENT * larger) & ((100 + PERCENT) * bits <= (100 - PERCENT) * (smaller + larger))


def _probably_in(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``texts`` without most of the rows whose ``text_id`` is not in ``wanted``.

    Wanted ids set bits in a table of fixed size, so that other texts are left
    out where they are read and need not be shuffled. The more ids there are,
    the more other texts slip through; none that is wanted is ever left out.
    """
    place = F.pmod("text_id", F.lit(FILTER_BITS)) + 1
    number, position = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    table = wanted.groupBy(number.alias("__number")).agg(F.bitmap_construct_agg(position).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", F.shiftright(position, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, position.bitwiseAND(7).cast("int")) == 1
    return texts.join(F.broadcast(table), number == F.col("__number")).where(is_set).select(texts.columns)


def _links(pairs: DataFrame, sets: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Those of the distinct ``pairs`` of sets that are similar."""
    known = sets.select("set_id", "n_shingles", "text_id", "sketch")
    likely = pairs.join(_side(known, "a"), "a").join(_side(known, "b"), "b").where(_likely())
    likely = materialize(likely.select("a", "b", "a_text_id", "b_text_id"), "pairs")
    wanted = materialize(likely.select(F.explode(F.array("a_text_id", "b_text_id")).alias("text_id")).distinct(), "wanted")
    texts = (
        _probably_in(docs.select(F.xxhash64(text).alias("text_id"), F.col(text).alias("text")), wanted)
        .join(wanted, "text_id", "left_semi")
        .groupBy("text_id")
        .agg(F.first("text").alias("text"))
    )
    texts = materialize(texts, "texts")

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([similar(x, y) for x, y in zip(a, b)], dtype=bool)

    return (
        likely.join(texts.select(F.col("text_id").alias("a_text_id"), F.col("text").alias("a_text")), "a_text_id")
        .join(texts.select(F.col("text_id").alias("b_text_id"), F.col("text").alias("b_text")), "b_text_id")
        .where(linked("a_text", "b_text"))
        .select("a", "b")
    )


def _unsettled(held: DataFrame, links: DataFrame) -> DataFrame:
    """Segment, set and component of the sets in segments that hold several components."""
    found = connected_components(links).withColumnRenamed("node", "set_id")
    placed = held.select("segment", "set_id").join(found, "set_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "set_id"))
    apart = placed.groupBy("segment").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return materialize(placed.join(apart.select("segment"), "segment", "left_semi"), "unsettled")


def group_near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", miss: float = MISS
) -> DataFrame:
    """doc_id, text_id, n_shingles, set_id and component_id of every row of ``docs``.

    Rows are linked if their sets of shingles have a similarity of at least
    ``PERCENT``; ``component_id`` is the smallest id that links lead to. Rows
    without words are linked with nothing. Rows without an id take part, and
    have no component if no row in it has an id. Equal sets are compared once.
    With a ``miss`` of 0 the join looks up every segment that could be the only
    shared one; otherwise the chance of losing a link is below ``miss``.

    Sets that share a segment are first compared with two of them alone: the
    first one, and one that differs from segment to segment, so that a set
    meets many members of a large group. This settles most near copies. Only
    sets that are still in different groups after that are compared pair by
    pair, each pair in the first segment that both have.
    """
    profiles = _profiles(docs, doc_id, text, miss)
    rows = profiles.where("n_shingles > 0")
    sets = materialize(
        rows.groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"),
            *(F.first(c).alias(c) for c in ("n_shingles", "text_id", "sketch", "segments")),
        ),
        "sets",
    )
    held = sets.select("set_id", F.explode("segments").alias("segment")).repartition("segment")
    hub = F.min_by("set_id", F.xxhash64("segment", "set_id")).alias("hub")
    shared = held.groupBy("segment").agg(F.count("*").alias("n"), F.min("set_id").alias("low"), hub).where("n > 1")
    held = materialize(held.join(shared, "segment"), "segments")
    tried = held.select(F.col("set_id").alias("a"), F.explode(F.array("low", "hub")).alias("b")).where("a != b")
    tried = tried.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    links = materialize(_links(tried, sets, docs, text), "links")

    unsettled = _unsettled(held, links)
    own = unsettled.groupBy("set_id").agg(F.first("component").alias("component"), F.collect_list("segment").alias("own"))
    own = own.join(sets.select("set_id", "n_shingles", "sketch"), "set_id")
    placed = materialize(own.withColumn("segment", F.explode("own")), "apart")
    first_shared = F.expr("segment = array_min(array_intersect(a_own, b_own))")
    rest = (
        _side(placed, "a", "segment")
        .join(_side(placed, "b", "segment"), "segment")
        .where(F.expr("a < b AND a_component != b_component") & _likely() & first_shared)
        .select("a", "b")
    )
    links = links.unionByName(_links(rest, sets, docs, text))

    components = sets.select("set_id", "first_id").join(
        connected_components(links).withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    components = materialize(components.withColumn("component", F.coalesce("component", "set_id")), "components")
    named = components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_set = components.join(named, "component").select("set_id", "component", "component_id")
    return (
        profiles.select("doc_id", "text_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id"))
        .join(of_set, "set_id", "left")
        .withColumn("component_id", F.when(F.col("set_id").isNull(), F.col("doc_id")).otherwise(F.col("component_id")))
    )


def keep_one_of_each_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    Rows without words are all kept.
    """
    groups = group_near_duplicates(docs, doc_id, text)
    order = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "text_id")
    first = groups.where("component IS NOT NULL").groupBy("component").agg(F.min(order).alias("first"))
    first = first.select(F.col("first.doc_id").alias("__id"), F.col("first.text_id").alias("__text"))
    keyed = docs.withColumn("__key", F.xxhash64(text))
    same = keyed[doc_id].eqNullSafe(first["__id"]) & (keyed["__key"] == first["__text"])
    kept = keyed.join(first, same, "left_semi").dropDuplicates([doc_id, "__key"]).drop("__key")
    without_words = ~F.coalesce(F.col(text).rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return kept.unionByName(docs.where(without_words))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's number of shingles and group of near duplicates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "n_shingles", "component_id")
