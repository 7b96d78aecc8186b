"""Plan properties of the batch jobs, and the statistics laws on generated shops."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kartwheel.operators import statistics as stats
from kartwheel.plans import (
                             reports)
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def test_flagship_scan_reads_only_needed_columns(spark, small_dir):
    plan = reports.product_statistics(spark, small_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint>" in plan
    assert "ReadSchema: struct<id:bigint,status:string>" in plan
    assert "ReadSchema: struct<id:bigint,name:string>" in plan


names = st.sampled_from(["Lamp", "lamp", "Vase", "Kettle", "Mug"])


@st.composite
def shops(draw, positive: bool):
    n_products = draw(st.integers(1, 5))
    products = [(i + 1, draw(names)) for i in range(n_products)]
    n_orders = draw(st.integers(1, 5))
    orders = [(i + 1, draw(st.sampled_from(["CREATED", "PENDING", "COMPLETE"])))
              for i in range(n_orders)]
    low = 1 if positive else 0
    lines = [(i + 1, draw(st.integers(1, n_orders)), draw(st.integers(1, n_products)),
              draw(st.integers(low, 5))) for i in range(draw(st.integers(0, 8)))]
    return products, orders, lines


def _frames(spark, products, orders, lines, sold=None):
    product = spark.createDataFrame(
        [(i, n, 1.0, (sold or {}).get(i, 0), 0) for i, n in products],
        "id long, name string, price double, sold long, waiting long")
    order = spark.createDataFrame(orders, "id long, status string")
    line = spark.createDataFrame(lines, "id long, order_id long, product_id long, quantity long")
    return product, order, line


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(shop=shops(positive=True))
def test_both_product_reports_agree_on_positive_lines(spark, shop):
    product, order, line = _frames(spark, *shop)
    a = sorted(map(tuple, stats.product_statistics(product, line, order).collect()))
    b = sorted(map(tuple, stats.product_statistics(product, line, order, positive_only=True)
                   .collect()))
    assert a == b
    assert sum(r[1] + r[2] for r in a) == sum(q for _, _, _, q in shop[2])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(shop=shops(positive=True), links=st.lists(st.tuples(st.integers(1, 5), st.integers(1, 3)),
                                                 min_size=3, max_size=8))
def test_category_reports_agree_when_counters_match(spark, shop, links):
    products, orders, lines = shop
    status = dict(orders)
    sold = {}
    for _, order_id, product_id, qty in lines:
        if status[order_id] == "COMPLETE":
            sold[product_id] = sold.get(product_id, 0) + qty
    product, order, line = _frames(spark, products, orders, lines, sold)
    ids = [i for i, _ in products]
    bridge_rows = [(k + 1, ids[(p - 1) % len(ids)], c) for k, (p, c) in enumerate(links)]
    used = sorted({c for _, _, c in bridge_rows})
    category = spark.createDataFrame([(c, f"Category{c}") for c in used], "id long, name string")
    bridge = spark.createDataFrame(bridge_rows, "id long, product_id long, category_id long")
    stored = [tuple(r) for r in stats.category_statistics(product, bridge, category)
              .orderBy("rank").collect()]
    delivered = [tuple(r) for r in stats.category_statistics_from_orders(
        category, bridge, product, line, order).orderBy("rank").collect()]
    assert stored == delivered
