"""Ordered scans within files that never put a whole file on one task.

Grouped reports carry meaning in line order: a heading names the product for
the lines below it. A window over a whole file would send every line of a
large export to one task. Instead lines are cut into fixed-size blocks of
consecutive positions; each block is scanned in its own window, and a small
per-block summary (one row per block, from hash aggregates) supplies
what earlier blocks carried in. The result equals a scan over the whole
file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16
BLOCK_COLUMN = "_block"
TASK_LINES = 1 << 18  # lines in one task of a large table, about


def block_of(order: Column, block_lines: int = BLOCK_LINES) -> Column:
    """Block number of a position: consecutive runs of ``block_lines``."""
    return F.floor(order / F.lit(block_lines)).cast("bigint")


def cluster_by_block(
    df: DataFrame, group: str, order: str, block_lines: int = BLOCK_LINES, total_lines: int = 0
) -> DataFrame:
    """Hash-partition rows by group and block ahead of ``ordered_scan``.

    Work placed after it (such as parsing) is spread over all blocks rather
    than done in the reading tasks, and joins on both columns reuse the
    partitioning. The partition count is the session's shuffle partition
    count, or more if ``total_lines`` need more for tasks of ``TASK_LINES``,
    and is kept as is, since the work after it is CPU-bound.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total_lines // TASK_LINES))
    return df.withColumn(BLOCK_COLUMN, block_of(F.col(order), block_lines)).repartition(parts, group, BLOCK_COLUMN)


def bring_together(df: DataFrame, *keys: str, task_rows: int = TASK_LINES) -> DataFrame:
    """Hash-partition rows by ``keys``, about ``task_rows`` to a task however many there are.

    Aggregates over these keys and any further ones need no other shuffle.
    The rows are counted first, so ``df`` should be cheap to read twice.
    """
    parts = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // task_rows))
    return df.repartition(parts, *keys)


def ordered_scan(
    df: DataFrame,
    group: str,
    order: str,
    sums: dict[str, Column] | None = None,
    lasts: dict[str, Column] | None = None,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add inclusive running sums and last non-null values per ``group``.

    ``order`` must be an integer position, unique within a group. For each
    name in ``sums`` the output holds the sum of that expression over rows of
    the group at or before the row; for each name in ``lasts``, the latest
    non-null value at or before the row.
    """
    sums = sums or {}
    lasts = lasts or {}
    names = [*sums, *lasts]
    blk = BLOCK_COLUMN
    staged = df if blk in df.columns else df.withColumn(blk, block_of(F.col(order), block_lines))
    staged = staged.withColumns({f"_v_{k}": v for k, v in {**sums, **lasts}.items()})

    w_in = Window.partitionBy(group, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = staged.withColumns(
        {
            **{f"_in_{k}": F.sum(f"_v_{k}").over(w_in) for k in sums},
            **{f"_in_{k}": F.last(f"_v_{k}", ignorenulls=True).over(w_in) for k in lasts},
        }
    )
    # One row per block: totals of the sums and the last non-null values.
    blocks = staged.groupBy(group, blk).agg(
        *[F.sum(f"_v_{k}").alias(f"_b_{k}") for k in sums],
        *[F.max_by(f"_v_{k}", F.when(F.col(f"_v_{k}").isNotNull(), F.col(order))).alias(f"_b_{k}") for k in lasts],
    )
    w_prev = Window.partitionBy(group).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select(
        group,
        blk,
        *[F.sum(f"_b_{k}").over(w_prev).alias(f"_c_{k}") for k in sums],
        *[F.last(f"_b_{k}", ignorenulls=True).over(w_prev).alias(f"_c_{k}") for k in lasts],
    )
    joined = scanned.join(carry, [group, blk], "left")
    out = joined.withColumns(
        {
            **{
                k: F.when(F.col(f"_in_{k}").isNull(), F.col(f"_c_{k}")).otherwise(
                    F.col(f"_in_{k}") + F.coalesce(F.col(f"_c_{k}"), F.lit(0))
                )
                for k in sums
            },
            **{k: F.coalesce(F.col(f"_in_{k}"), F.col(f"_c_{k}")) for k in lasts},
        }
    )
    drop = [blk] + [f"_{p}_{k}" for k in names for p in ("v", "in", "c")]
    return out.drop(*drop)
