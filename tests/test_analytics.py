"""Sketch-based and basket analytics against exact computations, and derived order jobs."""

from __future__ import annotations

import itertools
import json
import math
from collections import Counter

import duckdb

from kartwheel.plans import command_jobs, order_jobs, placement_jobs
from tests import models


def _rows(sql: str):
    return duckdb.connect().sql(sql).fetchall()


def test_approx_distinct_buyers_within_bound(spark, mid_dir):
    exact = dict(_rows(
        f"SELECT l.product_id, COUNT(DISTINCT LOWER(o.email)) FROM '{mid_dir}/order_product.parquet'"
        f" l JOIN '{mid_dir}/shop_orders.parquet' o ON o.id = l.order_id GROUP BY 1"))
    got = {r.product_id: r.buyers for r in order_jobs.approx_distinct_buyers(spark, mid_dir)
           .collect()}
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_few_buyers_need_a_small_sketch(spark, small_dir):
    # Only sketches kept as objects grow with their buyers; others take kilobytes for each product.
    plan = order_jobs.approx_distinct_buyers(spark, small_dir)._jdf.queryExecution().toString()
    assert "ObjectHashAggregate" in plan and "hll_sketch_agg" in plan


def test_order_value_quantiles_within_rank_bound(spark, mid_dir):
    prices: dict[str, list[float]] = {}
    for status, price in _rows(f"SELECT status, price FROM '{mid_dir}/shop_orders.parquet'"):
        prices.setdefault(status, []).append(price)
    got = order_jobs.order_value_quantiles(spark, mid_dir).collect()
    assert len(got) == 3 * len(prices)
    for r in got:
        values = sorted(prices[r.status])
        n = len(values)
        lo = sum(v < r.value for v in values)
        hi = sum(v <= r.value for v in values)
        target = r.q * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_frequent_product_sets_match_counting(spark, small_dir):
    baskets: dict[int, set[int]] = {}
    for order_id, product_id in _rows(
            f"SELECT order_id, product_id FROM '{small_dir}/order_product.parquet'"):
        baskets.setdefault(order_id, set()).add(product_id)
    counts = Counter()
    for items in baskets.values():
        for size in range(1, 5):
            counts.update(itertools.combinations(sorted(items), size))
    need = 0.01 * len(baskets)
    expected = {k: v for k, v in counts.items() if v >= need}
    got = {tuple(r["items"]): r.orders
           for r in order_jobs.frequent_product_sets(spark, small_dir, min_support=0.01).collect()}
    assert got == expected


def test_courier_workload_from_model(spark, mid_dir):
    start = dict(_rows(f"SELECT id, status FROM '{mid_dir}/shop_orders.parquet'"))
    rows = _rows(f"SELECT DISTINCT seq, action, body FROM '{mid_dir}/order_commands.parquet'")
    meta = {seq: (email, ts) for seq, email, ts in _rows(
        f"SELECT DISTINCT seq, email, ts FROM '{mid_dir}/order_commands.parquet'")}
    outcome, _ = models.replay_commands(rows, start)
    picks, orders = Counter(), {}
    actions = {seq: action for seq, action, _ in rows}
    for seq, (order_id, ok, _, _) in outcome.items():
        if ok and actions[seq] == "pick_up":
            email, ts = meta[seq]
            key = (email.lower(), ts.date())
            picks[key] += 1
            orders.setdefault(key, set()).add(order_id)
    got = {(r.email, r.day): (r.pickups, r.orders)
           for r in command_jobs.courier_workload(spark, mid_dir).collect()}
    assert got == {k: (v, len(orders[k])) for k, v in picks.items()}


def test_parsed_items_lines_and_reservations(spark, mid_dir):
    prices = dict(_rows(f"SELECT id, price FROM '{mid_dir}/product.parquet'"))
    bodies = _rows(f"SELECT DISTINCT seq, body FROM '{mid_dir}/order_requests.parquet'")
    kinds = {bool: "boolean", int: "integer", float: "decimal", str: "string",
             type(None): "null", list: "array", dict: "object"}
    accepted = {r.seq for r in placement_jobs.order_request_verdicts(spark, mid_dir)
                .where("accepted").collect()}
    expected_items, expected_lines = {}, {}
    waiting = Counter()
    for seq, body in bodies:
        try:
            data = json.loads(body)
        except ValueError:
            continue
        requests = data.get("requests") if isinstance(data, dict) else None
        if isinstance(requests, list) and requests:
            for n, item in enumerate(requests):
                def typed(key):
                    if not isinstance(item, dict) or key not in item:
                        return None, None
                    v = item[key]
                    kind = kinds[type(v)]
                    value = v if kind == "integer" and -2 ** 63 <= v < 2 ** 63 else None
                    return kind, value
                (it, iv), (qt, qv) = typed("id"), typed("quantity")
                expected_items[(seq, n)] = (it, qt, iv, qv)
        if seq in accepted:
            for n, item in enumerate(requests):
                pid, qty = int(item["id"]), int(item["quantity"])
                expected_lines[(seq, n)] = (pid, qty, prices[pid], qty * prices[pid])
                waiting[pid] += qty
    got_items = {(r.seq, r.item): (r.id_type, r.quantity_type, r.product_id, r.quantity)
                 for r in placement_jobs.order_requests_parsed(spark, mid_dir).collect()}
    assert got_items == expected_items
    got_lines = {(r.seq, r.item): (r.product_id, r.quantity, r.unit_price, r.line_total)
                 for r in placement_jobs.placed_order_lines(spark, mid_dir).collect()}
    assert got_lines.keys() == expected_lines.keys()
    for k, v in expected_lines.items():
        assert got_lines[k][:3] == v[:3] and math.isclose(got_lines[k][3], v[3])
    stored = {i: (s, w) for i, s, w in _rows(
        f"SELECT id, sold, waiting FROM '{mid_dir}/product.parquet'")}
    got = {r.id: (r.sold, r.waiting)
           for r in placement_jobs.reserved_counters(spark, mid_dir).collect()}
    assert got == {i: (s, w + waiting.get(i, 0)) for i, (s, w) in stored.items()}
