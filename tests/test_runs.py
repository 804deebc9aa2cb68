"""Incremental tables: merging landed exports and refreshing suggestions (inputs made up for the tests)."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from larder.operators import reports
from larder.plans import inventory, runs
from tests.compare import assert_same_rows
from larder.plans import inventory_sql
from tests.test_functions import RULES
from tests.test_reports import BASIC, NO_HEADER, REORDERED


def landed(spark, files):
    rows = []
    for name, (text, when) in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line, "S000001", when))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, shop_code string, landed_at timestamp")


def rows_of(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_merge_landed_reports(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    a, b = "SalesbyItemDetail_S000001_2026-02.csv", "SalesbyItemDetail_S000001_2026-03.csv"
    t1, t2, t3 = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5), dt.datetime(2026, 3, 9)

    first = landed(spark, {a: (BASIC, t1)})
    runs.merge_landed_reports(spark, first, RULES, table)
    expected, _ = reports.combine_sales_reports(first, RULES)
    assert rows_of(runs.current_sales(spark, table)) == rows_of(expected)

    # b lands and a is landed again with other content: a's rows are replaced.
    second = first.unionByName(landed(spark, {a: (REORDERED.replace("D4", "D5"), t2), b: (BASIC, t2)}))
    runs.merge_landed_reports(spark, second, RULES, table)
    now = runs.current_sales(spark, table)
    docs_a = {r.document_number for r in now.where(F.col("source_file") == a).collect()}
    assert docs_a == {"D0", "D1", "D3", "D5"}
    assert now.where(F.col("source_file") == b).count() == 4

    # a lands once more, now unusable: it loses its rows; a rerun changes nothing.
    third = second.unionByName(landed(spark, {a: (NO_HEADER, t3)}))
    runs.merge_landed_reports(spark, third, RULES, table)
    after = rows_of(runs.current_sales(spark, table))
    assert {r[11] for r in after} == {b}
    runs.merge_landed_reports(spark, third, RULES, table)
    assert rows_of(runs.current_sales(spark, table)) == after


def test_late_and_simultaneous_landings_are_merged(spark):
    table = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/sales"
    names = [f"SalesbyItemDetail_S000001_2026-0{i}.csv" for i in (1, 2, 3)]
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    lines = landed(spark, {names[0]: (BASIC, late)})
    runs.merge_landed_reports(spark, lines, RULES, table)
    lines = lines.unionByName(landed(spark, {names[1]: (BASIC, early), names[2]: (BASIC, late)}))
    runs.merge_landed_reports(spark, lines, RULES, table)
    expected, _ = reports.combine_sales_reports(lines, RULES)
    assert rows_of(runs.current_sales(spark, table)) == rows_of(expected)
    assert runs.merge_landed_reports(spark, lines, RULES, table).count() == 0


def test_refresh_drops_removed_shops_and_sees_moved_values(spark):
    # Two made-up shops; the second disappears, the first has an order received.
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    purchase = "shop_code string, date string, ingredient string, ordered_qty string, expected_delivery string, received_date string"

    def write(name, shops, dates):
        for table, rows, schema in (
            ("stock_counts", [(s, "Flour", "1", "3/2/2026") for s in shops],
             "shop_code string, ingredient string, stock string, date string"),
            ("purchase_lines", [(s, "3/3/2026", "Flour", "5", *dates) for s in shops], purchase),
            ("stock_policy", [(s, "Flour", 10, 1) for s in shops],
             "shop_code string, ingredient string, required_stock int, order_multiple int"),
        ):
            spark.createDataFrame(rows, schema).write.parquet(f"{work}/{name}/{table}.parquet")
        return runs.refresh_order_suggestion(spark, f"{work}/{name}", f"{work}/state")

    assert {r.shop_code for r in write("v1", ["S1", "S2"], ("3/9/2026", None)).collect()} == {"S1", "S2"}
    second = write("v2", ["S1"], (None, "3/9/2026"))
    assert rows_of(second) == rows_of(inventory.order_suggestion(spark, f"{work}/v2").select(*second.columns))


def test_unreadable_state_is_an_error(spark):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert not runs._exists(spark, f"{work}/absent")
    with open(f"{work}/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        runs._exists(spark, work)


def test_refresh_recomputes_changed_shops(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = work + "/state"
    for t in ("stock_counts", "purchase_lines", "stock_policy"):
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{work}/v1/{t}.parquet")
    first = runs.refresh_order_suggestion(spark, f"{work}/v1", state)
    assert_same_rows(first, f"{work}/v1", inventory_sql.ORDER_SUGGESTION_SQL)

    # One shop gets a new count (an item made up for the test) and loses a policy row.
    counts = spark.read.parquet(f"{src}/stock_counts.parquet")
    policy = spark.read.parquet(f"{src}/stock_policy.parquet")
    shop = policy.select("shop_code").first()[0]
    dropped = policy.where(F.col("shop_code") == shop).select("ingredient").first()[0]
    extra = spark.createDataFrame([(shop, "Made Up Item", "3", "6/27/2026")], counts.schema)
    counts.unionByName(extra).write.parquet(f"{work}/v2/stock_counts.parquet")
    spark.read.parquet(f"{src}/purchase_lines.parquet").write.parquet(f"{work}/v2/purchase_lines.parquet")
    policy.where(~((F.col("shop_code") == shop) & (F.col("ingredient") == dropped))).write.parquet(
        f"{work}/v2/stock_policy.parquet")
    second = runs.refresh_order_suggestion(spark, f"{work}/v2", state)
    assert_same_rows(second, f"{work}/v2", inventory_sql.ORDER_SUGGESTION_SQL)
    again = runs.refresh_order_suggestion(spark, f"{work}/v2", state)
    assert_same_rows(again, f"{work}/v2", inventory_sql.ORDER_SUGGESTION_SQL)
    assert inventory.order_suggestion(spark, f"{work}/v2").count() == second.count()
