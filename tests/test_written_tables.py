"""Jobs leave their tables behind, and ordered results keep their order."""

import os

import pytest

from larder.plans import inventory, runs
from larder.plans.storage import table_location

TABLES = {
    "clean_stock_counts": {"stock_counts": "counts", "stock_count_rejects": "stock_count_rejects"},
    "clean_purchase_lines": {"purchase_lines": "purchases"},
    "stock_consumption": {"stock_consumption": "intervals"},
    "period_report": {"period_report": "report", "adjustment_alerts": "adjustment_alerts"},
    "order_suggestion": {"order_suggestion": "suggestions"},
}


@pytest.mark.parametrize("job", TABLES)
def test_tables_are_overwritten(spark, data_dir, job):
    folder = os.path.join(data_dir, "sf0.001")
    for name in TABLES[job]:  # what an earlier run left
        spark.range(3).write.mode("overwrite").parquet(table_location(spark, name))
    returned = getattr(inventory, job)(spark, folder)
    for name, plan in TABLES[job].items():
        written, expected = spark.read.parquet(table_location(spark, name)), getattr(inventory, plan)(spark, folder)
        assert written.columns == expected.columns
        assert sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
    assert returned.count() == spark.read.parquet(table_location(spark, next(iter(TABLES[job])))).count()


def test_period_report_is_in_order(spark, data_dir):
    rows = inventory.period_report(spark, os.path.join(data_dir, "sf0.01")).collect()
    keys = [(r.shop_code, r.period_start, r.ingredient) for r in rows]
    assert len(set(keys)) > 100 and keys == sorted(keys)


def test_suggestions_are_in_review_order(spark, data_dir):
    rows = runs.inventory_planning_run(spark, os.path.join(data_dir, "sf0.01")).collect()
    keys = [(r.order_status, -r.suggested_order_qty, r.shop_code, r.ingredient) for r in rows]
    assert len({k[0] for k in keys}) == 2 and keys == sorted(keys)
