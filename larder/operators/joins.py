"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

def shared_folder(spark) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions expose no SparkContext
            folder = None
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    return folder.rstrip("/")


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet under the shared checkpoint folder and
    continue from the written table.

    Used where one expensive intermediate (such as parsed report lines)
    feeds several branches of a plan: it is computed once, each branch reads
    only the columns it needs, its lineage is cut, and a lost executor
    re-reads it instead of recomputing the inputs. Every call writes a new
    folder, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/larder-{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
