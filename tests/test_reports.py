"""Report flattening on small invented exports (all names and values are made up for the tests)."""

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import reports
from larder.operators.scan import TASK_LINES, cluster_by_block, ordered_scan
from tests.test_functions import RULES

LANDED = dt.datetime(2026, 3, 1, 8, 0, 0)

BASIC = "\ufeff" + """Example Kitchen
Sales by Item Detail

Item,Type,Date,Document Number,Qty. Sold,Revenue
,Sale,2/1/2026,D0,1,$1.00
Miso Ramen,,,,,
,Sale,2/2/2026,D1,2,"$1,200.50"
,Sale,2/2/2026,D1,2,"$1,200.50"
,Sale,not a date,D2,1,$9.00
Total - Miso Ramen,,,,5,"$2,410.00"
$Egg,,,,,
,Refund,2/3/2026,D3,-1,($2.00)
Steak Bowl,,,,,
,Sale,2/8/2026,D4,"1,000",$15.00
Total,,,,,"""

REORDERED = """Example Kitchen

Qty. Sold,Item,Date,Document Number,Type,Revenue
1,,2/1/2026,D0,Sale,$1.00
,Miso Ramen,,,,
2,,2/2/2026,D1,Sale,"$1,200.50"
2,,2/2/2026,D1,Sale,"$1,200.50"
1,,not a date,D2,Sale,$9.00
5,Total - Miso Ramen,,,,"$2,410.00"
,$Egg,,,,
-1,,2/3/2026,D3,Refund,($2.00)
,Steak Bowl,,,,
"1,000",,2/8/2026,D4,Sale,$15.00"""

NO_REVENUE = """Item,Transaction Type,Date,Document Number,Qty. Sold
"Gyoza, Pork",,,,
,Sale,2026-02-10,D9,3"""

NO_DOCUMENT = """Item,Type,Date,Qty. Sold,Revenue
Miso Ramen,,,,
,Sale,2/2/2026,2,$3.00"""

NO_HEADER = """Just a summary
Total,5"""

TOO_WIDE = """Item,Type,Date,Document Number,Qty. Sold,Revenue
Miso Ramen,,,,,
,Sale,2/2/2026,D1,2,$3.00,extra"""

TITLE_HEADER = """Item sales by date
Item,Type,Date,Document Number,Qty. Sold,Revenue
Miso Ramen,,,,,
,Sale,2/2/2026,D1,2,$3.00"""


def lines_df(spark, files):
    rows = []
    for name, text in files.items():
        for i, line in enumerate(text.split("\n"), start=1):
            rows.append((name, i, line, "S000001", LANDED))
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, shop_code string, landed_at timestamp")


def test_basic_report(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC})
    sales, audit = reports.combine_sales_reports(lines, RULES)
    got = {r.document_number: r for r in sales.collect()}
    assert set(got) == {"D0", "D1", "D3", "D4"}
    assert (got["D0"].category, got["D0"].product_name, got["D0"].weekday) == ("Unknown", None, "Sunday")
    assert (got["D1"].category, got["D1"].product_name, got["D1"].revenue) == ("Other", "Miso Ramen", Decimal("1200.5"))
    assert (got["D3"].category, got["D3"].product_name, got["D3"].qty_sold, got["D3"].revenue) == (
        "Topping", "Egg", Decimal("-1"), None)
    assert (got["D4"].category, got["D4"].qty_sold, got["D4"].revenue, got["D4"].weekday) == (
        "Drink", None, Decimal("15"), "Sunday")
    a = audit.first()
    assert (a.status, a.row_count, a.reason) == ("accepted", 5, None)


def test_flatten_keeps_repeats(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC})
    rows, _ = reports.flatten_sales_report(lines, RULES)
    assert rows.count() == 5
    assert rows.where(F.col("document_number") == "D1").count() == 2


def test_copies_in_two_files_both_stay(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC,
                             "SalesbyItemDetail_S000001_2026-02 (1).csv": REORDERED})
    sales, _ = reports.combine_sales_reports(lines, RULES)
    assert sales.count() == 8
    pairs = reports.overlapping_exports(sales).collect()
    assert [(p.file_a, p.file_b, p.shared_rows) for p in pairs] == [
        ("SalesbyItemDetail_S000001_2026-02 (1).csv", "SalesbyItemDetail_S000001_2026-02.csv", 4)]


def test_newest_export_of_each_shop_day(spark):
    a, b, c, d = (f"SalesbyItemDetail_S000001_2026-02 ({i}).csv" for i in range(4))
    early, late = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    landed = {a: (BASIC, late), b: (REORDERED, late), c: (BASIC, early), d: (NO_HEADER, dt.datetime(2026, 3, 9))}
    lines = lines_df(spark, {name: text for name, (text, _) in landed.items()})
    when = F.create_map(*(F.lit(x) for name, (_, at) in landed.items() for x in (name, at)))
    sales, status = reports.combine_sales_reports(lines.withColumn("landed_at", when[F.col("file_name")]), RULES)
    newest = reports.newest_per_shop_day(sales, status)
    # Of the two that landed last, the greater name stays wherever it has sales; the rejected one replaces nothing.
    days = {name: {r.date for r in sales.where(F.col("source_file") == name).collect()} for name in (a, b)}
    expected = {(day, b if day in days[b] else a) for day in days[a] | days[b]}
    assert {(r.date, r.source_file) for r in newest.collect()} == expected
    assert newest.where(F.col("source_file") == b).exceptAll(sales.where(F.col("source_file") == b)).count() == 0
    assert newest.where(F.col("source_file") == b).count() == sales.where(F.col("source_file") == b).count()


def test_file_rules(spark):
    files = {
        "SalesbyItemDetail_S000001_2026-03.csv": NO_REVENUE,
        "SalesbyItemDetail_S000001_2026-04.csv": NO_DOCUMENT,
        "SalesbyItemDetail_S000001_2026-05.csv": NO_HEADER,
        "SalesbyItemDetail_S000001_2026-06.csv": TOO_WIDE,
        "SalesbyItemDetail_S000001_2026-07.csv": TITLE_HEADER,
        "PaymentsSummary_S000001_2026-03.csv": BASIC,
    }
    sales, audit = reports.combine_sales_reports(lines_df(spark, files), RULES)
    status = {r.source_file: (r.status, r.row_count, r.reason) for r in audit.collect()}
    assert "PaymentsSummary_S000001_2026-03.csv" not in status
    assert status["SalesbyItemDetail_S000001_2026-03.csv"] == ("accepted", 1, None)
    assert status["SalesbyItemDetail_S000001_2026-04.csv"][0] == "rejected"
    assert "Document Number" in status["SalesbyItemDetail_S000001_2026-04.csv"][2]
    assert status["SalesbyItemDetail_S000001_2026-05.csv"][0] == "rejected"
    assert status["SalesbyItemDetail_S000001_2026-06.csv"][0] == "rejected"
    assert status["SalesbyItemDetail_S000001_2026-07.csv"][0] == "rejected"
    row = sales.first()
    assert (row.product_name, row.category, row.revenue, row.qty_sold) == ("Gyoza, Pork", "Other", None, Decimal(3))


def test_no_usable_file_fails(spark):
    _, audit = reports.combine_sales_reports(
        lines_df(spark, {"SalesbyItemDetail_S000001_2026-05.csv": NO_HEADER}), RULES)
    with pytest.raises(ValueError):
        reports.require_accepted(audit)


def test_header_lines_and_checks(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC})
    h = reports.header_lines(lines).first()
    assert (h.header_line_no, h.preamble_lines) == (4, 2)
    assert h.header_columns == ["Item", "Type", "Date", "Document Number", "Qty. Sold", "Revenue"]
    sub = reports.subtotal_check(lines).collect()
    # 2 + 2 detail units under Miso Ramen against a reported 5
    assert [(r.line_no, r.product_name, r.reported_qty, r.detail_qty) for r in sub] == [
        (10, "Miso Ramen", Decimal(5), Decimal(4))]
    bad = reports.unparsed_lines(lines).collect()
    assert [r.line_no for r in bad] == [9]


def test_ordered_scan_matches_brute_force(spark):
    # Several blocks per group: the carry between blocks must reproduce a
    # whole-group scan.
    rows = []
    for g in ("a", "b"):
        for i in range(1, 40):
            v = f"{g}{i}" if i % 7 == 0 else None
            rows.append((g, i, v, i % 3))
    df = spark.createDataFrame(rows, "g string, o bigint, v string, x int")
    out = ordered_scan(df, "g", "o", sums={"s": F.col("x")}, lasts={"l": F.col("v")}, block_lines=5)
    got = {(r.g, r.o): (r.s, r.l) for r in out.collect()}
    for g in ("a", "b"):
        s, last = 0, None
        for i in range(1, 40):
            s += i % 3
            if i % 7 == 0:
                last = f"{g}{i}"
            assert got[(g, i)] == (s, last)


def test_block_size_does_not_change_results(spark):
    # Blocks of 3 lines put every file over several blocks, so headings are
    # carried across block edges.
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC,
                             "SalesbyItemDetail_S000001_2026-02 (1).csv": REORDERED,
                             "SalesbyItemDetail_S000001_2026-03.csv": NO_REVENUE})
    whole, audit_whole = reports.combine_sales_reports(lines, RULES)
    small, audit_small = reports.combine_sales_reports(lines, RULES, block_lines=3)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, small.collect()))
    assert sorted(map(tuple, audit_whole.collect())) == sorted(map(tuple, audit_small.collect()))


def test_lines_are_dealt_by_file_and_block(spark, capsys):
    """Without broadcasts, every shuffle that carries lines goes by file and block."""
    lines = spark.createDataFrame(
        [
            ("SalesbyItemDetail.csv", i, line, "S1", None)
            for i, line in enumerate(
                ["Item,Date,Qty. Sold,Document Number,Type", "Soup,,,,", ",1/2/2024,1,D1,Sale", ",1/3/2024,2,D2,Sale"], 1
            )
        ],
        "file_name string, line_no long, line string, shop_code string, landed_at timestamp",
    )
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled"]
    before = {n: spark.conf.get(n) for n in names}
    try:
        spark.conf.set(names[0], "-1")
        spark.conf.set(names[1], "false")
        body, files = reports.body_lines(lines, block_lines=2)
        filled = reports.with_product_heading(
            reports.accepted_lines(body, reports.file_status(body, files)), block_lines=2
        )
        filled.explain("formatted")
        assert [r.heading for r in filled.orderBy("line_no").collect()] == ["Soup"] * 3
    finally:
        for n, value in before.items():
            spark.conf.set(n, value)
    shuffle = r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((.*?), \d+\)"
    keys = [keys for columns, keys in re.findall(shuffle, capsys.readouterr().out) if "qty_text" in columns]
    assert keys and all("_block" in k for k in keys), keys


def test_tasks_grow_in_number_not_in_size(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC})
    clustered = cluster_by_block(lines, "file_name", "line_no", total_lines=9 * TASK_LINES + 1)
    assert clustered.rdd.getNumPartitions() == 10


def test_two_million_lines_are_spread_over_eight_tasks(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC})
    assert cluster_by_block(lines, "file_name", "line_no", total_lines=1 << 21).rdd.getNumPartitions() >= 8


def test_equal_rows_and_products_across_blocks(spark):
    head = ["Item,Type,Date,Document Number,Qty. Sold,Revenue", "Miso Ramen,,,,,"]
    text = "\n".join([*head, *[",Sale,2/2/2026,D1,2,$3.00"] * 9])
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": text})
    for size in (2, 3, 100):
        assert [r.product_name for r in reports.combine_sales_reports(lines, RULES, size)[0].collect()] == ["Miso Ramen"]
        assert reports.flatten_sales_report(lines, RULES, size)[0].count() == 9


def test_only_products_of_several_blocks_are_put_together_again(spark):
    head = ["Item,Type,Date,Document Number,Qty. Sold,Revenue", "Miso Ramen,,,,,"]
    text = "\n".join([*head, *[",Sale,2/2/2026,D1,2,$3.00"] * 9, "Gyoza,,,,,", *[",Sale,2/2/2026,D1,2,$3.00"] * 2])
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": text})
    for size in (2, 3, 12, 100):
        repeats = reports.duplicate_sale_lines(lines, RULES, size)
        assert repeats._jdf.queryExecution().executedPlan().toString().count("hashpartitioning") == 1
        assert {r.product_name: r.copies for r in repeats.collect()} == {"Miso Ramen": 9, "Gyoza": 2}


def test_only_days_of_several_exports_are_compared(spark):
    lines = lines_df(spark, {"SalesbyItemDetail_S000001_2026-02.csv": BASIC})
    sales = reports.finish_sales_rows(
        lines.selectExpr(
            "'Other' category", "line product_name", "1.0 qty_sold", "2.0 revenue", "date'2026-02-02' date",
            "'D1' document_number", "'Sale' transaction_type", "file_name source_file", "shop_code",
        )
    )
    plan = reports.overlapping_exports(sales)._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.rindex("collect_set(source_file") < plan.index("LeftSemi")
