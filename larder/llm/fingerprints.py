"""Compare versions of a text by fingerprints that give back what differs.

A text's paragraphs are digested, and every digest is added to three cells of
a small table: cells hold a count and the exclusive or of the digests. Subtracting two texts' tables cancels what they share. A
cell left with one digest reveals it; taking it out of its other cells reveals
more, until every digest that only one text has is known. If the tables are
too small for that, larger ones are compared.

Everything is built from Spark's array functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CELLS = 48  # of a fingerprint; enough to tell about 35 differences
PARAGRAPH = 60  # characters from which a paragraph is cut after its next full stop, or after twice as many more
ROUNDS = 16  # of revealing digests; a table that suffices needs fewer
BLOCK_ROWS = 512  # documents that are sorted together to find neighbours
MAX_BLOCKS = 65_536  # bounds the table of blocks, which is broadcast

CHECK_BITS = 20  # of a digest, which follow from its other bits
CHECK_MASK = (1 << CHECK_BITS) - 1


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _checked(value: Column) -> Column:
    """``value`` with its last bits replaced by check bits made from the others.

    An exclusive or of several digests hardly ever has the right check bits.
    """
    rest = value.bitwiseAND(~CHECK_MASK)
    return rest.bitwiseOR(F.xxhash64(rest).bitwiseAND(CHECK_MASK))


def paragraphs(text: Column) -> Column:
    """Digests of the distinct paragraphs; long ones are cut into groups of sentences."""
    found = F.regexp_extract_all(
        text, F.lit(rf"[^\n]{{{PARAGRAPH}}}[^\n.]{{0,{2 * PARAGRAPH}}}\.?|[^\n]+"), F.lit(0)
    )
    return F.array_distinct(F.transform(found, lambda p: _checked(F.xxhash64(p))))


def _cell(cell: Column, n: Column, digest: Column) -> Column:
    return F.struct(cell.alias("cell"), n.alias("n"), digest.alias("digest"))


def _entries(digest: Column, n: Column, cells: Column) -> Column:
    """The three cells that a digest belongs to, one in each third of the table."""
    third = F.floor(cells / 3)
    at = [(F.pmod(F.shiftright(digest, CHECK_BITS + 14 * k), third) + third * k).cast("int") for k in range(3)]
    return F.array(*(_cell(a, n, digest) for a in at))


def _merged(entries: Column) -> Column:
    """Entries of the same cell added up; cells that cancel out are left out."""

    def add(a: Column, b: Column) -> Column:
        return _cell(b["cell"], a["n"] + b["n"], a["digest"].bitwiseXOR(b["digest"]))

    def sums(e: Column) -> Column:
        ends = F.filter(
            F.sequence(F.lit(1), F.size(e)), lambda i: (i == F.size(e)) | (e[i - 1]["cell"] != F.get(e, i)["cell"])
        )
        return _let(
            ends,
            lambda ends: F.transform(
                ends,
                lambda end, k: _let(
                    F.when(k == 0, 0).otherwise(ends[F.greatest(k - 1, F.lit(0))]),
                    lambda before: F.when(end - before == 1, e[before]).otherwise(
                        F.aggregate(F.slice(e, before + 2, end - before - 1), e[before], add)
                    ),
                ),
            ),
        )

    summed = _let(F.sort_array(entries), lambda e: F.when(F.size(e) == 0, e).otherwise(sums(e)))
    return F.filter(summed, lambda c: (c["n"] != 0) | (c["digest"] != 0))


def table(digests: Column, cells: Column) -> Column:
    """The cells of a set of digests, empty ones left out."""
    return _merged(F.flatten(F.transform(digests, lambda d: _entries(d, F.lit(1), cells))))


def _difference(a: Column, b: Column, cells: Column) -> Column:
    """How many digests only one of two tables holds; null if the tables are too small to tell."""
    negative = F.transform(b, lambda c: _cell(c["cell"], -c["n"], c["digest"]))
    state = F.struct(
        _merged(F.concat(a, negative)).alias("left"), F.lit(0).alias("found"), F.lit(False).alias("ended")
    )

    def reveal(state: Column) -> Column:
        single = F.filter(state["left"], lambda c: (F.abs(c["n"]) == 1) & (c["digest"] == _checked(c["digest"])))
        known = F.transform(single, lambda c: F.struct(c["digest"].alias("digest"), c["n"].alias("n")))

        def without(known: Column) -> Column:
            taken = F.flatten(F.transform(known, lambda d: _entries(d["digest"], -d["n"], cells)))
            return F.struct(
                _merged(F.concat(state["left"], taken)).alias("left"),
                (state["found"] + F.size(known)).alias("found"),
                (F.size(known) == 0).alias("ended"),
            )

        return _let(F.array_distinct(known), without)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        state,
        lambda s, _: F.when(s["ended"] | (F.size(s["left"]) == 0), s).otherwise(reveal(s)),
        lambda s: F.when(F.size(s["left"]) == 0, s["found"]),
    )


def likeness(a: Column, b: Column, a_table: Column, b_table: Column, cells: int = CELLS) -> Column:
    """Share of the paragraphs of two texts that both have, from 0 to 1.

    ``a`` and ``b`` are the paragraphs' digests, from which larger tables are
    made when the given ones are too small. Two texts without paragraphs are
    alike.
    """
    total = F.size(a) + F.size(b)

    def retry(factor: int) -> Column:
        larger = total * factor + 3 * factor
        return _let(larger, lambda n: _difference(table(a, n), table(b, n), n))

    # the last resort, of which no case is known, counts every paragraph as different
    different = F.coalesce(_difference(a_table, b_table, F.lit(cells)), retry(2), retry(6), total)
    return _let(different, lambda d: F.when(total == 0, 1.0).otherwise((total - d) / (total + d)))


def shown(table: Column) -> Column:
    """A table as text: cell, count and digests of each cell in use."""
    return F.array_join(
        F.transform(table, lambda c: F.concat_ws(":", c["cell"], c["n"], F.hex(c["digest"]))), ","
    )


def with_next_text(docs: DataFrame, doc_id: str = "doc_id", columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by descending id.

    The last row is followed by the first. Rows without an id come last; rows
    of the same id are ordered by the first of ``columns``. Rows are sorted in
    blocks of neighbouring ids, each with a copy of the row that follows it.
    """
    ids = docs.agg(F.count("*"), F.min(doc_id), F.max(doc_id)).first()
    low, high = (ids[1] or 0) - 1, ids[2] or 0
    blocks = min(MAX_BLOCKS, ids[0] // BLOCK_ROWS + 1)
    width = (high - low) // blocks + 1
    rank = F.coalesce(F.col(doc_id).cast("long"), F.lit(low))
    placed = docs.withColumns({"__rank": rank, "__block": F.floor((rank - low) / width), "__guest": F.lit(False)})
    first = placed.groupBy("__block").agg(F.max("__rank").alias("__rank"))
    every = Window.partitionBy(F.lit(0)).orderBy("__block")
    above = F.coalesce(F.lead("__block").over(every), F.first("__block").over(every))
    guests = placed.drop("__block", "__guest").join(
        F.broadcast(first.select("__rank", above.alias("__block"))), "__rank"
    )
    together = placed.unionByName(guests.withColumn("__guest", F.lit(True)))
    order = Window.partitionBy("__block").orderBy("__guest", F.desc("__rank"), columns[0])
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return together.withColumns(following).where(~F.col("__guest")).drop("__rank", "__block", "__guest")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited version of it.

    The edit replaces the last third of the text by the beginning of the next
    document's. Likeness is given to the edited version and to the next one.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.length("text")
    cut = F.floor(size / 3).cast("int")
    edited = F.concat(F.left("text", size - cut), F.left("next_text", cut))
    cells = F.lit(CELLS)
    return (
        with_next_text(docs)
        .select("doc_id", size.cast("long").alias("n_chars"), "text", edited.alias("edited"), "next_text")
        .select(
            "doc_id",
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            *(paragraphs(F.col(c)).alias(d) for c, d in (("text", "a"), ("edited", "b"), ("next_text", "c"))),
        )
        .select("*", *(table(F.col(c), cells).alias(f"{c}_table") for c in "abc"))
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            shown(F.col("a_table")).alias("fingerprint"),
            shown(F.col("b_table")).alias("edited_fingerprint"),
            likeness(F.col("a"), F.col("b"), F.col("a_table"), F.col("b_table")).alias("near_edited"),
            likeness(F.col("a"), F.col("c"), F.col("a_table"), F.col("c_table")).alias("near_next"),
        )
    )
