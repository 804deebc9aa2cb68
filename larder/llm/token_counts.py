"""Count the tokens of documents once for each distinct text.

Counts are kept in a cache table keyed by the digest of the text and the
digest of the tokenizer's definition. A run joins its texts to the cache,
encodes each distinct missing text once and appends what it has counted.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from functools import lru_cache

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.pieces import PieceMemo, piece_encoder, read_text, split_before_words
from larder.operators.joins import shared_folder

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


@lru_cache(maxsize=4)
def _counter(definition: str) -> PieceMemo:
    encode = piece_encoder(definition)
    return PieceMemo(lambda new: list(map(len, encode(new))))


def count_text(definition: str, text: str) -> int:
    """Tokens of one text under a byte-level tokenizer definition."""
    first, *words = split_before_words(text)
    return sum(_counter(definition)([first, *(" " + w for w in words)]))


def _digest(text) -> F.Column:
    """Digest of the content: a missing text counts as an empty one."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _stored(spark: SparkSession, cache: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(cache)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def with_token_counts(docs: DataFrame, tokenizer_file: str, cache: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, encoding only texts that ``cache`` lacks.

    Every row is kept, repeated rows too; a null text has the count of an
    empty one. Two runs that count the same text at the same time both append
    it, which does no harm. The tokenizer must be byte-level.
    """
    spark = docs.sparkSession
    definition = read_text(tokenizer_file)
    version = hashlib.sha256(definition.encode()).hexdigest()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: count_text(definition, t))

    known = _stored(spark, cache).where(F.col("tokenizer") == version)
    (
        docs.select(_digest(F.col(text)).alias("digest"), F.coalesce(text, F.lit("")).alias("content"))
        .groupBy("digest")
        .agg(F.first("content").alias("content"))
        .join(known, "digest", "left_anti")
        .select(F.lit(version).alias("tokenizer"), "digest", count("content").alias("n_tokens"))
        .write.mode("append")
        .parquet(cache)
    )
    counts = (
        _stored(spark, cache)
        .where(F.col("tokenizer") == version)
        .groupBy(F.col("digest").alias("__digest"))
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    keyed = docs.drop("n_tokens").withColumn("__digest", _digest(F.col(text)))
    return keyed.join(counts, "__digest", "left").drop("__digest")


def document_token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None, limit: int = 512
) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds ``limit`` tokens.

    The cache lies in the folder that the setting ``larder.token_cache.dir``
    names. Without it the run counts into a new folder under the session's
    checkpoint folder.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = spark.conf.get("larder.token_cache.dir", None)
    cache = cache or f"{shared_folder(spark)}/larder-token-counts-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    return with_token_counts(docs, tokenizer_file, cache).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
