"""Reading landed CSV files and optional ledger columns (inputs made up for the tests)."""

import tempfile

import pytest
from pyspark.sql import functions as F

from larder.operators.reports import csv_cells
from larder.sources import tables


def test_csv_cells_of_any_length(spark):
    long = "x" * 50_000
    cases = {
        f'"{long}",b': [long, "b"],
        '"' + '""' * 20_000 + '",b': ['"' * 20_000, "b"],
        'a,"b ""c"", d",': ["a", 'b "c", d', ""],
        '"open,b': ['"open', "b"],
        "": [""],
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    for r in df.select("line", csv_cells(F.col("line")).alias("cells")).collect():
        assert r.cells == cases[r.line]


def test_purchases_without_received_date(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.createDataFrame(
        [("S1", "3/3/2026", "Flour", "5", None)],
        "shop_code string, date string, ingredient string, ordered_qty string, expected_delivery string",
    ).write.parquet(f"{folder}/purchase_lines.parquet")
    assert tables.purchase_lines(spark, folder).first().received_date is None
