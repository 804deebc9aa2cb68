"""Every job with reference SQL equals it, on the smallest and the odd tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from larder.plans import inventory, inventory_sql, runs, sales, sales_sql
from tests.compare import assert_same_rows, duck

PAIRS = [(inventory, inventory_sql, k) for k in dir(inventory_sql) if k.endswith("_SQL")] + [
    (sales, sales_sql, k) for k in dir(sales_sql) if k.endswith("_SQL")
]
JOBS = [
    (getattr(m, k[:-4].lower(), None) or getattr(runs, k[:-4].lower(), None), getattr(s, k), k[:-4].lower())
    for m, s, k in PAIRS
]
JOBS = [j for j in JOBS if j[0] is not None]


@pytest.mark.parametrize("job,sql,name", JOBS, ids=[j[2] for j in JOBS])
def test_job_matches_reference_sql(spark, data_dir, job, sql, name):
    folder = os.path.join(data_dir, "sf0.001")
    assert_same_rows(job(spark, folder), folder, sql)


@pytest.mark.parametrize("name", ["combine_sales_reports", "report_subtotal_check", "stock_consumption", "order_suggestion"])
def test_odd_tables(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    job = getattr(sales, name, None) or getattr(inventory, name)
    sql = getattr(sales_sql, f"{name.upper()}_SQL", None) or getattr(inventory_sql, f"{name.upper()}_SQL")
    assert_same_rows(job(spark, folder), folder, sql)


def test_audit_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    audit = sales.sales_ingest_audit(spark, folder)
    assert_same_rows(audit.select("source_file", "shop_code", "status", "row_count"), folder, sales_sql.INGEST_STATUS_SQL)
    assert audit.where((F.col("status") == "rejected") & F.col("reason").isNull()).count() == 0
    assert audit.where((F.col("status") == "accepted") & F.col("reason").isNotNull()).count() == 0


def test_preview_is_a_top_ten(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    preview = sales.sales_preview_first10(spark, folder).collect()
    _, rows = duck(folder, f"WITH {sales_sql.PARSED} SELECT date, product_name FROM sales")
    def key(d, p):
        return (d, p is None, p or "")

    ordered = sorted(key(d, p) for d, p in rows)
    assert len(preview) == min(10, len(ordered))
    assert sorted(key(r.date, r.product_name) for r in preview) == ordered[: len(preview)]


def test_approx_product_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {(r.shop_code, r.period_start): r for r in sales.approx_weekly_product_count(spark, folder).collect()}
    _, exact = duck(folder, f"WITH {sales_sql.PARSED}, {sales_sql.PERIOD_SALES} SELECT * FROM period_sales")
    assert len(approx) == len(exact)
    for shop, week, qty, n in exact:
        a = approx[(shop, week)]
        assert a.total_sold_qty == qty
        assert (a.product_count_approx == n) if n <= 10 else abs(a.product_count_approx - n) <= 0.05 * n


def test_approx_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    approx = {(r.shop_code, r.year, r.month): r for r in sales.approx_distinct_documents_monthly(spark, folder).collect()}
    _, exact = duck(folder, f"WITH {sales_sql.PARSED} SELECT shop_code, year, month, count(DISTINCT document_number), "
                            "count(*) FROM sales GROUP BY ALL")
    for shop, year, month, docs, lines in exact:
        a = approx[(shop, year, month)]
        assert a.sale_lines == lines
        assert abs(a.documents_approx - docs) <= 0.05 * docs


def test_approx_rate_quantiles(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r.ingredient: r for r in inventory.approx_consumption_rate_quantiles(spark, folder).collect()}
    _, rows = duck(folder, f"WITH {inventory_sql.CONSUMPTION} SELECT ingredient, avg_daily_consumption_interval FROM consumption")
    by = {}
    for ing, v in rows:
        by.setdefault(ing, []).append(v)
    assert set(got) == set(by)
    for ing, vals in by.items():
        vals.sort()
        n = len(vals)
        assert got[ing].intervals == n
        for q, v in ((0.5, got[ing].p50), (0.9, got[ing].p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)
