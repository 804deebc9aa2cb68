"""Scheduled runs: the planning run and the incremental table refreshes.

These jobs persist tables under the session's output root
(``larder.plans.storage``) and return what they wrote.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.orders import order_status, round_up_to_multiple, shortfall
from larder.functions.parse import QUANTITY_TYPE
from larder.operators import consumption as cons
from larder.operators import replenishment as repl
from larder.operators import reports
from larder.plans import inventory, sales
from larder.plans.storage import save, table_location

KEY = ["shop_code", "ingredient"]


def _scope(folder: str) -> str:
    """Stable short name for an input folder, so state of one landing
    folder never mixes with another's."""
    return hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:12]


def inventory_planning_run(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The full planning run.

    Loads and validates sales, counts and purchases; writes the interval
    table, the period report, the adjustment alerts and the order
    suggestion (each overwriting the previous run); returns the suggestions
    in review order. An empty sales table is allowed: the order decision
    uses no sales.
    """
    counts = inventory.counts(spark, folder)
    purchases = inventory.purchases(spark, folder)
    policy = inventory.policy(spark, folder)
    sales_table = sales.sales_or_empty(spark, folder)
    intervals = save(spark, cons.stock_consumption(counts, purchases), "stock_consumption")
    report = save(
        spark,
        cons.sort_period_report(cons.period_report(intervals, sales_table)),
        "period_report",
    )
    save(spark, cons.adjustment_alerts(report), "adjustment_alerts")
    periods = report.select(*cons.PERIOD_CONSUMPTION_COLUMNS)
    suggestion = save(spark, repl.order_suggestion(policy, counts, purchases, periods, n), "order_suggestion")
    return repl.sort_suggestions(suggestion)


# ---------------------------------------------------------------------------
# Sales table kept current as exports land.
#
# Layout under the table folder:
#   rows/batch=<n>/   sale rows of the files processed in run n
#   files/batch=<n>/  status and landing time of every file processed in run n
# The current table holds, per file name, the rows of its latest run, and
# only when that run accepted it. A re-landed file therefore replaces its
# rows, a file now rejected loses them, and nothing is ever deleted. A run
# writes its rows before its file records, and the next run takes the number
# after the last recorded one, so a rerun after a failure repeats its batch.
# ---------------------------------------------------------------------------


def current_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    files = spark.read.parquet(f"{table_dir}/files")
    latest = files.groupBy("source_file").agg(F.max("batch").alias("batch"))
    live = files.join(latest, ["source_file", "batch"], "inner").where(F.col("status") == "accepted")
    rows = spark.read.parquet(f"{table_dir}/rows")
    return rows.join(live.select("source_file", "batch"), ["source_file", "batch"], "left_semi").select(
        *reports.SALES_COLUMNS
    )


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was written at ``path``; any other read error is raised."""
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def merge_landed_reports(spark: SparkSession, lines: DataFrame, rules, table_dir: str) -> DataFrame:
    """Merge report files not yet in the sales table, or landed anew, into it.

    A file counts as new by its own last recorded landing, not by that of
    other files, so one that arrives late is still merged. Of a file landed
    more than once since the last run, the latest landing wins. Returns the
    per-file audit of this run (empty when nothing new landed).
    """
    files_dir = f"{table_dir}/files"
    lines = reports.report_files(lines)
    landings = lines.groupBy("file_name").agg(F.max("landed_at").alias("landed_at"))
    batch = 1
    if _exists(spark, files_dir):
        recorded = spark.read.parquet(files_dir)
        batch = recorded.agg(F.max("batch")).first()[0] + 1
        seen = recorded.groupBy(F.col("source_file").alias("file_name")).agg(
            F.max("landed_at").alias("seen_at"), F.lit(True).alias("is_seen")
        )
        landings = (
            landings.join(seen, "file_name", "left")
            .where(F.col("is_seen").isNull() | (F.col("landed_at") > F.col("seen_at")))
            .select("file_name", "landed_at")
        )
    if landings.isEmpty():
        return spark.createDataFrame([], "source_file string, shop_code string, status string, row_count bigint, reason string")
    same_landing = (lines.file_name == landings.file_name) & lines.landed_at.eqNullSafe(landings.landed_at)
    new = lines.join(landings, same_landing, "left_semi")
    table, status = reports.combine_sales_reports(new, rules)
    table.write.mode("overwrite").parquet(f"{table_dir}/rows/batch={batch}")
    status.write.mode("overwrite").parquet(f"{files_dir}/batch={batch}")
    return spark.read.parquet(f"{files_dir}/batch={batch}")


def sales_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge newly landed exports of ``folder`` into its persistent sales
    table and return the current table. Rerunning changes nothing."""
    table_dir = table_location(spark, f"sales_upsert/{_scope(folder)}")
    merge_landed_reports(spark, sales.lines(spark, folder), sales.rules(spark, folder), table_dir)
    return current_sales(spark, table_dir)


# ---------------------------------------------------------------------------
# Order suggestion kept current by shop.
# ---------------------------------------------------------------------------


def _shop_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shop: an order-independent digest of its ledger and
    policy rows (sum and count of row hashes), and whether it has policy."""
    from larder.sources import tables

    parts = []
    for name, df in (
        ("counts", tables.stock_counts(spark, folder)),
        ("purchases", tables.purchase_lines(spark, folder)),
        ("policy", tables.stock_policy(spark, folder)),
    ):
        # xxhash64 skips nulls; the null flags keep a value from changing columns unseen.
        h = F.xxhash64(*[F.col(c).cast("string") for c in df.columns], *[F.col(c).isNull() for c in df.columns])
        parts.append(
            df.groupBy("shop_code").agg(
                F.sum(h.cast("decimal(38,0)")).alias(f"{name}_sum"), F.count(F.lit(1)).alias(f"{name}_n")
            )
        )
    out = parts[0].join(parts[1], "shop_code", "full").join(parts[2], "shop_code", "full")
    return out.withColumn(
        "digest",
        F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in out.columns if c != "shop_code"]), 256),
    ).select("shop_code", "digest", F.coalesce(F.col("policy_n"), F.lit(0)).alias("policy_rows"))


def refresh_order_suggestion(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Recompute suggestions of shops whose inputs changed and merge them.

    The suggestion table is partitioned by shop; a changed shop's partition
    is overwritten whole (dynamic partition overwrite), which also removes
    policy items that disappeared. Shops that now have no policy row, or no
    row at all, are left out of the result. Unchanged inputs change nothing.
    """
    fp_dir = f"{table_dir}/fingerprints"
    current = _shop_fingerprints(spark, folder)
    if _exists(spark, fp_dir):
        old = spark.read.parquet(fp_dir).select("shop_code", F.col("digest").alias("old"))
        changed = current.join(old, "shop_code", "left").where(
            F.col("old").isNull() | (F.col("old") != F.col("digest"))
        )
    else:
        changed = current
    changed_shops = changed.select("shop_code").distinct()
    if changed_shops.limit(1).count() > 0:
        c = inventory.counts(spark, folder).join(changed_shops, "shop_code", "left_semi")
        p = inventory.purchases(spark, folder).join(changed_shops, "shop_code", "left_semi")
        pol = inventory.policy(spark, folder).join(changed_shops, "shop_code", "left_semi")
        periods = cons.period_consumption(cons.stock_consumption(c, p))
        fresh = repl.order_suggestion(pol, c, p, periods)
        (
            fresh.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("shop_code")
            .parquet(f"{table_dir}/suggestions")
        )
        current.write.mode("overwrite").parquet(fp_dir)
    live = current.where(F.col("policy_rows") > 0).select("shop_code")
    if not _exists(spark, f"{table_dir}/suggestions"):
        return spark.createDataFrame([], inventory.suggestions(spark, folder).schema)
    table = spark.read.parquet(f"{table_dir}/suggestions").join(live, "shop_code", "left_semi")
    return table.select(*repl.SUGGESTION_COLUMNS)


def order_suggestion_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_order_suggestion(spark, folder, table_location(spark, f"order_suggestion_refresh/{_scope(folder)}"))


# ---------------------------------------------------------------------------
# Replay of the order rule as of past weeks.
# ---------------------------------------------------------------------------


def order_suggestion_history(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    """The order rule replayed at the end of every week a shop reported.

    For shop week p (a period with consumption) and each policy item: stock
    is the latest count on or before the week's Sunday; on order is what was
    ordered by then (lines without an order date count from the start) and
    not received by then; recent usage is the item's average over the shop's
    n latest periods up to p. The latest week thus reproduces today's rule
    on the data known at that week's end.

    Everything is aggregated per item and week first and carried forward
    with windows over an item's weeks (calendar-bounded), so no raw ledger
    row is paired with more than one week.
    """
    counts = inventory.counts(spark, folder)
    purchases = inventory.purchases(spark, folder)
    policy = inventory.policy(spark, folder)
    periods = cons.period_consumption(cons.stock_consumption(counts, purchases))
    weeks = periods.select("shop_code", F.col("period_start").alias("week")).distinct()
    grid = policy.join(weeks, "shop_code", "inner")

    stock_week = counts.groupBy(*KEY, F.trunc(F.col("date"), "week").alias("week")).agg(
        F.max(F.struct("date", "stock")).alias("last")
    )
    ordered = purchases.groupBy(
        *KEY, F.coalesce(F.trunc(F.col("date"), "week"), F.lit("0001-01-01").cast("date")).alias("week")
    ).agg(F.sum("ordered_qty").alias("ordered"))
    received = (
        purchases.where(F.col("received_date").isNotNull())
        .groupBy(
            *KEY,
            F.greatest(
                F.trunc(F.col("received_date"), "week"), F.coalesce(F.trunc(F.col("date"), "week"), F.lit("0001-01-01").cast("date"))
            ).alias("week"),
        )
        .agg(F.sum("ordered_qty").alias("received"))
    )
    events = (
        grid.select(*KEY, "week")
        .unionByName(stock_week.select(*KEY, "week"))
        .unionByName(ordered.select(*KEY, "week"))
        .unionByName(received.select(*KEY, "week"))
        .distinct()
        .join(stock_week, [*KEY, "week"], "left")
        .join(ordered, [*KEY, "week"], "left")
        .join(received, [*KEY, "week"], "left")
    )
    w = Window.partitionBy(*KEY).orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = events.select(
        *KEY,
        "week",
        F.last("last", ignorenulls=True).over(w).alias("last"),
        (F.coalesce(F.sum("ordered").over(w), F.lit(0)) - F.coalesce(F.sum("received").over(w), F.lit(0)))
        .cast(QUANTITY_TYPE)
        .alias("pending_order_qty"),
    )
    rolling = repl.rolling_recent_consumption(periods, n).withColumnRenamed("period_start", "week")
    joined = (
        grid.join(carried, [*KEY, "week"], "left")
        .join(rolling, [*KEY, "week"], "left")
        .select(
            "shop_code",
            "ingredient",
            "week",
            "required_stock",
            "order_multiple",
            F.col("last.stock").alias("current_stock"),
            F.col("last.date").alias("stock_count_date"),
            "pending_order_qty",
            "avg_daily_consumption",
            "avg_period_consumption",
            "periods_used",
        )
    )
    return _decide_history(joined)


def _decide_history(joined: DataFrame) -> DataFrame:
    """Apply the order rule to one row per policy item and week."""
    cols = ["week", "shop_code", "ingredient", "order_status", "suggested_order_qty", "current_stock",
            "pending_order_qty", "effective_stock", "required_stock", "raw_order_suggestion",
            "avg_daily_consumption", "avg_period_consumption", "periods_used", "stock_count_date", "order_multiple"]
    zero = F.lit(0).cast(QUANTITY_TYPE)
    d = joined.withColumns(
        {
            "current_stock": F.coalesce(F.col("current_stock"), zero).cast(QUANTITY_TYPE),
            "pending_order_qty": F.coalesce(F.col("pending_order_qty"), zero).cast(QUANTITY_TYPE),
            "avg_daily_consumption": F.coalesce(F.col("avg_daily_consumption"), F.lit(0.0)),
            "avg_period_consumption": F.coalesce(F.col("avg_period_consumption"), F.lit(0.0)),
            "periods_used": F.coalesce(F.col("periods_used"), F.lit(0)).cast("bigint"),
            "order_multiple": F.coalesce(F.col("order_multiple"), F.lit(1)).cast(QUANTITY_TYPE),
        }
    )
    d = d.withColumn("effective_stock", (F.col("current_stock") + F.col("pending_order_qty")).cast(QUANTITY_TYPE))
    d = d.withColumn("raw_order_suggestion", shortfall(F.col("required_stock"), F.col("effective_stock")))
    d = d.withColumn("suggested_order_qty", round_up_to_multiple(F.col("raw_order_suggestion"), F.col("order_multiple")))
    d = d.withColumn("order_status", order_status(F.col("suggested_order_qty")))
    return d.select(*cols)
