"""Score documents for quality with a classifier learnt from labelled ones.

A text is described by statistics of its bytes, words and lines. Each class of
labelled documents is taken to be normally distributed in them, with a
covariance of its own that is shrunk towards its diagonal. The score is the
chance that a text belongs to the good class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.joins import materialize

#: Kinds of bytes, and the share of each that a text has before its bytes are
#: counted. Short texts thus stay near the usual shares.
BYTES = (
    (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", 0.03),
    (b"0123456789", 0.01),
    (b".,;:?'\"-()", 0.03),
    (b"!#$%&*+/<=>@[\\]^_`{|}~", 0.01),
    (b"\n", 0.01),
    (b" ", 0.15),
    (bytes(range(128, 256)), 0.03),
)
PRIOR_BYTES, PRIOR_WORDS = 64, 20  # weight of those shares, and of usual words and lines
STATISTICS = len(BYTES) + 5
SHRINKAGE = 0.1  # weight of the diagonal in a covariance
LEAST_VARIANCE = 1e-3

_kinds = np.array([[b in kind for kind, _ in BYTES] for b in range(256)], np.float64)
_usual = PRIOR_BYTES * np.array([share for _, share in BYTES])


def statistics(text: str | None) -> np.ndarray:
    """Logarithms of length, shares of bytes, and variety and repetition of words and lines.

    A null text has those of an empty one.
    """
    content = (text or "").encode("utf-8", "surrogatepass")
    counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    words = content.split()
    lines = [line for line in content.split(b"\n") if line.strip()]
    values = [
        len(content) + 1,
        (len(content) + 6.5 * PRIOR_WORDS) / (len(words) + PRIOR_WORDS),
        (len(set(words)) + PRIOR_WORDS) / (len(words) + PRIOR_WORDS),
        (sum(map(bytes.__eq__, words, words[1:])) + 1) / (len(words) + PRIOR_WORDS),
        (len(lines) - len(set(lines)) + 2) / (len(lines) + PRIOR_WORDS),
        *((counts @ _kinds + _usual) / (len(content) + PRIOR_BYTES)),
    ]
    return np.log(values)


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with an array of the ``statistics`` of each text."""

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(statistics)

    return docs.withColumn("statistics", described(text))


@dataclass(frozen=True)
class NormalClass:
    """One class: its mean, the Cholesky factor of its covariance, and the constant of its log density."""

    mean: np.ndarray
    factor: np.ndarray
    constant: float

    @classmethod
    def of(cls, share: float, mean: np.ndarray, covariance: np.ndarray) -> NormalClass:
        variances = np.diag(np.diag(covariance))
        shrunk = (1 - SHRINKAGE) * covariance + SHRINKAGE * variances + LEAST_VARIANCE * np.eye(len(mean))
        factor = np.linalg.cholesky(shrunk)
        return cls(mean, factor, float(np.log(share) - np.log(np.diag(factor)).sum()))

    def log_density(self, rows: np.ndarray) -> np.ndarray:
        distances = np.linalg.solve(self.factor, (rows - self.mean).T)
        return self.constant - 0.5 * np.square(distances).sum(axis=0)


@dataclass(frozen=True)
class Classifier:
    """The good and the poor class; either is missing if no example of it was given."""

    good: NormalClass | None
    poor: NormalClass | None

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of the good class; 0.5 for all rows if there were no examples at all."""
        if self.good is None or self.poor is None:
            return np.full(len(rows), 0.5 + 0.5 * (self.good is not None) - 0.5 * (self.poor is not None))
        odds = self.good.log_density(rows) - self.poor.log_density(rows)
        return 1 / (1 + np.exp(-np.clip(odds, -700, 700)))

    def column(self, described: str = "statistics") -> Column:
        @F.pandas_udf("double")
        def scores(rows: pd.Series) -> pd.Series:
            return pd.Series(self.score(np.stack(rows.to_list())) if len(rows) else [], dtype=np.float64)

        return scores(described)


def learn(examples: DataFrame, label: str = "quality") -> Classifier:
    """A classifier from all ``examples``, which have ``statistics`` and a label of 0 or 1.

    Examples without a label are left out. Spark reduces them to the means and
    covariances of two classes, however many there are.
    """
    at = [F.col("statistics")[i] for i in range(STATISTICS)]
    pairs = [(i, j) for i in range(STATISTICS) for j in range(i + 1)]
    moments = (
        examples.where(F.col(label).isin(0, 1))
        .groupBy(F.col(label).alias("label"))
        .agg(
            F.count("*").alias("n"),
            F.array(*map(F.avg, at)).alias("mean"),
            F.array(*(F.covar_pop(at[i], at[j]) for i, j in pairs)).alias("covariances"),
        )
        .collect()
    )
    classes = {}
    for row in moments:
        covariance = np.zeros((STATISTICS, STATISTICS))
        for (i, j), value in zip(pairs, row["covariances"]):
            covariance[i, j] = covariance[j, i] = value
        classes[row["label"]] = NormalClass.of(row["n"] / sum(r["n"] for r in moments), np.array(row["mean"]), covariance)
    return Classifier(classes.get(1), classes.get(0))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document; a third of the labels is held out to test the scores."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    described = materialize(
        with_statistics(docs).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "statistics"), "statistics"
    )
    classifier = learn(described.where(~F.col("held_out")).join(labels, "doc_id"))
    return described.select("doc_id", "held_out", classifier.column().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
