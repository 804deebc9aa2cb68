"""Where jobs write their tables.

Jobs that persist results (the sales table, the period report, the order
suggestion) write under one shared root folder. The root comes from the
session: ``larder.output.dir`` if set, else a ``larder`` folder inside the
cluster's checkpoint folder (``spark.checkpoint.dir``). Nothing falls back
to a machine-local folder, since executors elsewhere could not see it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OUTPUT_CONF = "larder.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def output_root(spark: SparkSession) -> str:
    value = spark.conf.get(OUTPUT_CONF, None)
    if value:
        return value.rstrip("/")
    cp = checkpoint_dir(spark)
    if cp:
        return cp.rstrip("/") + "/larder"
    raise RuntimeError(f"set {OUTPUT_CONF} or spark.checkpoint.dir to a folder all executors share")


def table_location(spark: SparkSession, name: str) -> str:
    return f"{output_root(spark)}/tables/{name}"


def save(spark: SparkSession, df: DataFrame, name: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as table ``name`` and return the written table.

    Reading the written files back cuts the lineage: later steps start from
    stored data, and a lost executor cannot force a recompute of the inputs.
    """
    path = table_location(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)
