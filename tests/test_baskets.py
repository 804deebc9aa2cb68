"""Pairs and rules of products against plain counts (receipts made up for the tests)."""

import random
from collections import Counter
from itertools import combinations

from larder.operators import baskets

SCHEMA = "shop_code string, document_number string, product_name string"


def plain_pairs(rows):
    receipts = {}
    for shop, document, product in rows:
        if document is not None and product is not None:
            receipts.setdefault((shop, document), set()).add(product.strip().lower())
    counts = Counter((shop, *pair) for (shop, _), held in receipts.items() for pair in combinations(sorted(held), 2))
    return sorted((*pair, n) for pair, n in counts.items())


def test_pair_counts_do_not_depend_on_sizes(spark):
    r = random.Random(2)
    rows = [(f"S{r.randrange(2)}", f"D{r.randrange(60)}", f"{r.choice(' ')}P{r.randrange(30)}") for _ in range(600)]
    rows += [("S0", None, "P1"), ("S0", "D1", None), ("S0", "D1", "É"), ("S0", "D1", "p1 "), ("S1", "D999", "alone")]
    sales = spark.createDataFrame(rows, SCHEMA)
    for sizes in ((1 << 16, 512), (50, 7), (1, 1)):
        assert sorted(map(tuple, baskets.product_pair_counts(sales, *sizes).collect())) == plain_pairs(rows)
    assert baskets.product_pair_counts(sales.limit(0)).count() == 0


def test_a_receipt_with_thousands_of_products_is_spread(spark):
    n = 1500
    sales = spark.range(n).selectExpr("'S1' shop_code", "'D1' document_number", "concat('P', id) product_name")
    pairs = baskets.product_pair_counts(sales, bucket_products=200)
    assert pairs.count() == n * (n - 1) // 2
    assert pairs.where("documents <> 1 OR product_a >= product_b").count() == 0


def test_rules_exactly_at_both_limits(spark):
    # 1,000 receipts: {a, b} is on 10 of them, {a, c} on 9, and a is on 100, so that b follows a in exactly a tenth.
    held = [["a", "b"]] * 10 + [["a", "c"]] * 9 + [["a"]] * 81 + [["b", "b "]] * 90 + [["d"]] * 810
    rows = [("S1", str(i), product) for i, products in enumerate(held) for product in products]
    sales = spark.createDataFrame(rows, SCHEMA)
    found = {(tuple(r.antecedent), r.consequent): r for r in baskets.basket_rules(sales, "0.01", "0.1").collect()}
    assert set(found) == {(("a",), "b"), (("b",), "a")}
    rule = found[("a",), "b"]
    assert (rule.documents, rule.antecedent_documents, rule.confidence, rule.lift) == (10, 100, 0.1, 1.0)
    assert len(baskets.basket_rules(sales, "0.01", "0.1001").collect()) == 0
    assert {r.documents for r in baskets.basket_rules(sales, "0.009", "0.05").collect()} == {9, 10}
    assert baskets.basket_rules(sales.limit(0)).count() == 0


def test_rules_of_larger_sets(spark):
    rows = [("S1", f"{i}", p) for i in range(10) for p in ("x", "y", "z")] + [("S1", "10", "x"), ("S2", "10", "x")]
    rules = baskets.basket_rules(spark.createDataFrame(rows, SCHEMA), "0.5", "0.9").collect()
    found = {(tuple(r.antecedent), r.consequent): (r.documents, r.antecedent_documents) for r in rules}
    assert found[("y", "z"), "x"] == (10, 10) and found[("x", "z"), "y"] == (10, 10)
    assert (("x",), "y") not in found and len(found) == 7  # x is on 12 receipts, so 10 of them are too few
