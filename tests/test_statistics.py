"""Owner reports against independent SQL formulations and their stated laws."""

from __future__ import annotations


from kartwheel.operators import statistics as stats
from kartwheel.plans import reports
from tests.conftest import assert_same_rows, duck_rows


def test_product_statistics_matches_sql(spark, mid_dir):
    got = reports.product_statistics(spark, mid_dir).collect()
    assert_same_rows(got, duck_rows(mid_dir, reports.PRODUCT_STATISTICS_SQL))


def test_product_statistics_positive_matches_sql(spark, mid_dir):
    got = reports.product_statistics_positive(spark, mid_dir).collect()
    assert_same_rows(got, duck_rows(mid_dir, reports.PRODUCT_STATISTICS_POSITIVE_SQL))


def test_category_statistics_matches_sql(spark, mid_dir):
    got = reports.category_statistics(spark, mid_dir).collect()
    assert_same_rows(got, duck_rows(mid_dir, reports.CATEGORY_STATISTICS_SQL))


def test_category_statistics_from_orders_matches_sql(spark, mid_dir):
    got = reports.category_statistics_from_orders(spark, mid_dir).collect()
    assert_same_rows(got, duck_rows(mid_dir, reports.CATEGORY_STATISTICS_FROM_ORDERS_SQL))


def test_odd_tables_match_sql(spark, odd_dir):
    for job, sql in [(reports.product_statistics, reports.PRODUCT_STATISTICS_SQL),
                     (reports.category_statistics, reports.CATEGORY_STATISTICS_SQL),
                     (reports.category_statistics_from_orders,
                      reports.CATEGORY_STATISTICS_FROM_ORDERS_SQL)]:
        assert_same_rows(job(spark, odd_dir).collect(), duck_rows(odd_dir, sql))


def _shop(spark):
    product = spark.createDataFrame(
        [(1, "Kettle", 10.0, 4, 0), (2, "Kettle", 5.0, 0, 0), (3, "Lamp", 2.0, 7, 1),
         (4, "Never ordered", 1.0, 0, 0), (5, "Zero only", 3.0, 0, 0)],
        "id long, name string, price double, sold long, waiting long")
    orders = spark.createDataFrame(
        [(1, "COMPLETE"), (2, "CREATED"), (3, "PENDING")], "id long, status string")
    lines = spark.createDataFrame(
        [(1, 1, 1, 2), (2, 1, 1, 3), (3, 2, 2, 4), (4, 3, 3, 1), (5, 2, 5, 0),
         (6, 99, 3, 8)],  # line 6 points at a missing order and is ignored
        "id long, order_id long, product_id long, quantity long")
    return product, orders, lines


def test_product_statistics_edges(spark):
    product, orders, lines = _shop(spark)
    got = {r.name: (r.sold, r.waiting)
           for r in stats.product_statistics(product, lines, orders).collect()}
    assert got == {"Kettle": (5, 4), "Lamp": (0, 1), "Zero only": (0, 0)}
    positive = {r.name: (r.sold, r.waiting) for r in
                stats.product_statistics(product, lines, orders, positive_only=True).collect()}
    assert positive == {"Kettle": (5, 4), "Lamp": (0, 1)}


def test_category_ranking_ties_and_missing(spark):
    product, orders, lines = _shop(spark)
    category = spark.createDataFrame(
        [(1, "Garden 2"), (2, "Garden 10"), (3, "Empty"), (4, "")], "id long, name string")
    bridge = spark.createDataFrame(
        [(1, 1, 1), (2, 3, 2), (3, 1, 4), (4, 1, 4), (5, 3, 9)],
        "id long, product_id long, category_id long")
    got = [tuple(r) for r in stats.category_statistics(product, bridge, category)
           .orderBy("rank").collect()]
    # '' holds product 1 twice (8), then the tie at 7 breaks by code point.
    assert got == [(1, "", 8), (2, "Garden 10", 7), (3, "Garden 2", 4)]
    from_orders = [tuple(r) for r in stats.category_statistics_from_orders(
        category, bridge, product, lines, orders).orderBy("rank").collect()]
    assert from_orders == [(1, "", 10), (2, "Garden 2", 5), (3, "Empty", 0), (4, "Garden 10", 0)]
    assert {r.rank for r in stats.category_statistics(product, bridge, category).collect()} \
        == {1, 2, 3}
