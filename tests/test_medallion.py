"""The gated build publishes only a mart whose checks pass."""

from __future__ import annotations

import pytest
from paymatch.plans.medallion import medallion_build
from paymatch.plans.quality import quality_suite
from paymatch.sources import store
from tests.builders import header, line, payment, table


def _write_clean_tables(spark, root):
    orders = [header(f"o{i}", customer_id=f"c{i}") for i in range(5)]
    lines = [line(f"o{i}", 1, 10 + i, 1, product="p1", seller="s1") for i in range(5)]
    pays = [payment(f"o{i}", 1, "credit_card", 11 + i) for i in range(5)]
    buyers = [{"customer_id": f"c{i}", "customer_unique_id": f"u{i}", "customer_zip_code_prefix": "01000",
               "customer_city": "x", "customer_state": "SP"} for i in range(5)]
    reviews = [{"review_id": f"r{i}", "order_id": f"o{i}", "review_score": 5,
                "review_creation_date": header("x")["order_purchase_timestamp"]} for i in range(5)]
    products = [{"product_id": "p1", "product_category_name": "beleza"}]
    sellers = [{"seller_id": "s1", "seller_zip_code_prefix": "01000", "seller_state": "SP"}]
    lookup = [{"product_category_name": "beleza", "product_category_name_english": "beauty"}]
    for name, rows in [("shop_orders", orders), ("order_lines", lines), ("order_payments", pays),
                       ("buyers", buyers), ("order_reviews", reviews), ("products", products),
                       ("sellers", sellers), ("category_names", lookup)]:
        table(spark, name, rows).write.parquet(f"{root}/{name}.parquet")


def test_clean_tables_pass_all_checks_and_publish(spark, scratch):
    root = f"{scratch}/landed"
    _write_clean_tables(spark, root)
    results = quality_suite(spark, root).collect()
    assert len(results) == 27 and all(r["passed"] for r in results)
    result = medallion_build(spark, root, f"{scratch}/mart", raise_on_failure=True)
    assert result.ok and result.published
    assert store.read_table(spark, f"{scratch}/mart").count() == 5
