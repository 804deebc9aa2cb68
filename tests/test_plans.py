"""Plan shape: Spark built-ins only, no product joins, filters and columns
pushed to the scans, and results independent of partitioning."""

import os

import pytest

from larder.operators import baskets
from larder.operators import sales as ops
from larder.operators.scan import bring_together
from larder.plans import inventory, sales
from tests.compare import assert_same_rows
from larder.plans import inventory_sql

JOBS = [sales.sales, sales.period_sales, inventory.intervals, inventory.suggestions,
        sales.top_products_weekly, sales.overlapping_exports, inventory.rolling_recent_consumption]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_udf_or_product_join(spark, data_dir, job):
    plan = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_report_scan_prunes_and_pushes(spark, data_dir):
    from larder.operators import reports
    from larder.sources import tables

    lines = tables.report_lines(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(reports.file_headers(lines))
    assert "StringStartsWith(file_name,SalesbyItemDetail)" in plan
    assert "ReadSchema: struct<file_name:string,line_no:bigint,line:string>" in plan
    counts = inventory.latest_stock(spark, os.path.join(data_dir, "sf0.001"))
    assert "ReadSchema: struct<shop_code:string,ingredient:string,stock:string,date:string>" in plan_text(counts)


def test_result_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert_same_rows(inventory.suggestions(spark, folder), folder, inventory_sql.ORDER_SUGGESTION_SQL)
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        assert_same_rows(inventory.intervals(spark, folder), folder, inventory_sql.STOCK_CONSUMPTION_SQL)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_rows_of_a_receipt_are_shuffled_once(spark):
    schema = "shop_code string, document_number string, product_name string, qty_sold decimal(18,4), revenue decimal(18,4), date date"
    rows = spark.createDataFrame([("S1", "D1", "Soup", None, None, None), ("S1", "D1", "Tea", None, None, None)], schema)
    assert plan_text(ops.document_totals(rows)).count("Exchange") == 1
    assert plan_text(baskets.receipt_products(rows).groupBy(*baskets.RECEIPT).count()).count("Exchange") == 1
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        assert bring_together(rows, "shop_code", task_rows=1).rdd.getNumPartitions() == 2
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
