"""Pack tokenized documents into as few sequences of a fixed length as possible.

Documents longer than a sequence are cut; all others stay whole. Pieces are
dealt into groups of bounded size, and each group is packed on its own: first
best fit, then a local search that moves and swaps pieces between underfull
sequences until some of them are empty. A group can waste part of one
sequence, out of thousands.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.pieces import PieceMemo, piece_encoder, read_text
from larder.operators.joins import materialize

SEQUENCE_TOKENS = 4096
GROUP_PIECES = 8192  # pieces packed together by one call
PATIENCE = 20  # sequences in a row that the local search fails to empty before it ends
END_ID = 1  # the id that closes a document

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
PLACES = "__row long, sequence_id long, offset long"


@lru_cache(maxsize=4)
def _word_ids(definition: str) -> PieceMemo:
    encode = piece_encoder(definition)
    return PieceMemo(lambda new: [array("I", ids).tobytes() for ids in encode(new)])


def document_ids(definition: str, text: str | None, end: int = END_ID) -> bytes:
    """Token ids of a text and the closing id, as little-endian 32-bit integers.

    The tokenizer must drop white space and never join words across it.
    """
    words = (text or "").replace("\n", " ").split(" ")
    return b"".join(_word_ids(definition)(words)) + end.to_bytes(4, "little")


def with_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, text: str = "text") -> DataFrame:
    """One row for each piece of each document: number, start, length and checksum of its ids.

    A null text counts as empty, and an empty document still has its closing
    id. All columns of ``docs`` but the text are kept.
    """
    definition = read_text(tokenizer_file)

    def cut(document: str | None) -> list[dict]:
        ids = document_ids(definition, document)
        return [
            {"piece": i, "start": at // 4, "length": len(ids[at : at + 4 * size]) // 4, "ids_crc32": zlib.crc32(ids[at : at + 4 * size])}
            for i, at in enumerate(range(0, len(ids), 4 * size))
        ]

    @F.pandas_udf(PIECES)
    def pieces(texts: pd.Series) -> pd.Series:
        return pd.Series([cut(t) for t in texts])

    kept = [F.col(c) for c in docs.columns if c not in (text, "piece", "start", "length", "ids_crc32")]
    return docs.select(*kept, F.inline(pieces(text)))


class Sequences:
    """Sequences under construction, with their pieces' lengths in order."""

    def __init__(self, lengths: list[int], size: int):
        self.lengths, self.size = lengths, size
        self.members: list[list[int]] = []  # of each sequence, shortest piece first
        self.free: list[int] = []
        self._open: list[tuple[int, int]] = []  # (free, sequence) of those with room
        for item in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
            at = bisect_left(self._open, (lengths[item], -1))
            to = self._open[at][1] if at < len(self._open) else self._new()
            self._put(item, to)

    def _new(self) -> int:
        self.members.append([])
        self.free.append(self.size)
        self._open.append((self.size, len(self.free) - 1))
        return len(self.free) - 1

    def _room(self, sequence: int, change: int) -> None:
        before = (self.free[sequence], sequence)
        at = bisect_left(self._open, before)
        if at < len(self._open) and self._open[at] == before:
            del self._open[at]
        self.free[sequence] += change
        if self.free[sequence]:
            insort(self._open, (self.free[sequence], sequence))

    def _put(self, item: int, to: int) -> None:
        insort(self.members[to], item, key=self.lengths.__getitem__)
        self._room(to, -self.lengths[item])

    def _take(self, item: int, out_of: int) -> None:
        self.members[out_of].remove(item)
        self._room(out_of, self.lengths[item])

    def improve(self) -> None:
        """Empty the emptiest sequences by exchanges that raise the sum of squared fills.

        Each exchange makes a fuller sequence fuller, so the search ends. It
        stops early once no fewer sequences can hold the pieces, or when it
        has failed ``PATIENCE`` times in a row.
        """
        least = -(-sum(self.lengths) // self.size)
        used, failures = sum(map(bool, self.members)), 0
        for source in sorted(range(len(self.free)), key=lambda s: -self.free[s]):
            if used <= least or failures == PATIENCE:
                break
            while self.members[source] and self._exchange(source):
                pass
            emptied = not self.members[source]
            used, failures = used - emptied, 0 if emptied else failures + 1

    def _exchange(self, source: int) -> bool:
        """Make some underfull, fuller sequence fuller with what ``source`` holds."""
        length, filled = self.lengths.__getitem__, self.size - self.free[source]
        for room, to in self._open:
            if to == source or self.size - room < filled or not self.members[to]:
                continue
            own, other = self.members[source], self.members[to]
            fits = bisect_right(own, room, key=length)
            if fits:  # move
                item = own[fits - 1]
                self._take(item, source)
                self._put(item, to)
                return True
            for back in other:  # one for one: the longest that fits in place of `back`
                at = bisect_right(own, length(back) + room, key=length)
                if at and length(own[at - 1]) > length(back):
                    self._swap(source, [own[at - 1]], to, [back])
                    return True
            for small, large in zip(own, own[1:]):  # two for one
                both = length(small) + length(large)
                at = bisect_left(other, both - room, key=length)
                if at < len(other) and length(other[at]) < both:
                    self._swap(source, [small, large], to, [other[at]])
                    return True
        return False

    def _swap(self, source: int, given: list[int], to: int, returned: list[int]) -> None:
        for item in given:
            self._take(item, source)
        for item in returned:
            self._take(item, to)
        for item in given:
            self._put(item, to)
        for item in returned:
            self._put(item, source)


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Positions in ``lengths`` by sequence, none longer than ``size`` in total."""
    sequences = Sequences(lengths, size)
    sequences.improve()
    return [members for members in sequences.members if members]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``length`` must not exceed ``size``.

    Only lengths travel to the packing tasks. Pieces are written once, so a
    lost executor's pieces come back in the same places.
    """
    stored = materialize(
        pieces.drop("sequence_id", "offset").withColumn("__row", F.monotonically_increasing_id()), "pieces"
    )
    groups = max(1, -(-stored.count() // group_pieces))

    def place(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("row", ignore_index=True)
        lengths, rows, first = frame["length"].tolist(), frame["row"].tolist(), int(frame["group"].iloc[0]) << 32
        found = []
        for number, members in enumerate(pack_lengths(lengths, size)):
            offset = 0
            for item in members:
                found.append((rows[item], first + number, offset))
                offset += lengths[item]
        return pd.DataFrame(found, columns=["__row", "sequence_id", "offset"])

    places = (
        stored.select(
            F.pmod(F.xxhash64("__row"), F.lit(groups)).alias("group"), F.col("__row").alias("row"), "length"
        )
        .groupBy("group")
        .applyInPandas(place, PLACES)
    )
    return stored.join(places, "__row").drop("__row")


def packed_documents(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer_file)


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(with_pieces(docs.select("doc_id", "text"), tokenizer_file))
