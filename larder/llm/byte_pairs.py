"""Encode texts with a byte-level vocabulary of ranks, and decode them again."""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.pieces import read_text

#: How a text is cut before bytes are merged; it belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Longest text, in characters, that is handed to the encoder in one call if it can be cut.
PART_CHARS = 100_000

#: Shortest run of white space, in characters, that is kept from the pattern,
#: whose search goes back through a run and can exhaust the stack.
LONG_BLANK = 50_000

_next_cut = re.compile(r" (?=\S)").search
_long_blanks = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{%d,}+" % LONG_BLANK).finditer


@lru_cache(maxsize=4)
def load_encoding(ranks: str):
    """The encoder of a rank file's content, once for each worker."""
    import tiktoken

    table = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = PART_CHARS) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters that encode independently.

    A part ends only before a space that a visible character follows. The
    pattern always begins a new match there, so no match is cut.
    """
    start = 0
    while len(text) - start > size and (cut := _next_cut(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode(ranks: str, text: str, size: int = PART_CHARS) -> list[int]:
    """The token ids of ``text``.

    A run of white space is one match of the pattern, but for its last
    character if something visible follows. Very long runs are cut out by that
    rule and encoded as the one match that they are.
    """
    encoding, ids, start = load_encoding(ranks), [], 0
    for blank in _long_blanks(text):
        end = blank.end() - (blank.end() < len(text))
        ids += [i for part in parts(text[start : blank.start()], size) for i in encoding.encode_ordinary(part)]
        ids += encoding._encode_single_piece(text[blank.start() : end])
        start = end
    return ids + [i for part in parts(text[start:], size) for i in encoding.encode_ordinary(part)]


def decode(ranks: str, ids: list[int]) -> bytes:
    """The bytes of ``ids``, which need not be valid UTF-8."""
    return load_encoding(ranks).decode_bytes(ids)


def with_token_ids(docs: DataFrame, rank_file: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``; a null text encodes as an empty one."""
    ranks = read_text(rank_file)

    @F.pandas_udf("array<int>")
    def ids(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: encode(ranks, t or ""))

    return docs.withColumn("token_ids", ids(text))


def with_decoded_bytes(encoded: DataFrame, rank_file: str, token_ids: str = "token_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its token ids stand for."""
    ranks = read_text(rank_file)

    @F.pandas_udf("binary")
    def content(ids: pd.Series) -> pd.Series:
        return ids.map(lambda x: b"" if x is None else decode(ranks, x.tolist()))

    return encoded.withColumn("decoded", content(token_ids))


def round_trip_digests(spark: SparkSession, sf_dir: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to.

    Ids are digested where they are made, so that a corpus of ids never
    travels between the Python worker and Spark.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = read_text(rank_file)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            ids = encode(ranks, text or "")
            shown = hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
            rows.append((len(ids), shown, hashlib.sha256(decode(ranks, ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return docs.select("doc_id", digests("text").alias("x")).select("doc_id", "x.*")
