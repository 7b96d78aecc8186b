"""Jobs that write tables: registration, erasure and the statistics export."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path

from kartwheel.functions.ordering import with_running_sum
from kartwheel.plans import account_jobs, reports
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from tests.conftest import assert_same_rows, duck_rows


def test_registration_writes_accepted_rows_once(spark, mid_dir):
    out = fresh_work_dir(spark, "registration-test")
    outcome = account_jobs.apply_account_registration(spark, mid_dir, out).collect()
    verdicts = account_jobs.registration_verdicts(spark, mid_dir)
    accepted = {r.seq for r in verdicts.where("accepted").collect()}
    assert {r.seq for r in outcome} == accepted
    max_id = duck_rows(mid_dir, "SELECT MAX(id) FROM accounts")[0][0]
    ids = sorted(r.account_id for r in outcome)
    assert ids == list(range(max_id + 1, max_id + 1 + len(accepted)))
    assert "password" not in sinks.read_output(spark, out, "outcome").columns
    roles = sinks.read_output(spark, out, "account_roles_added").collect()
    assert {r.role_id for r in roles} <= {2, 3} and len(roles) == len(accepted)
    again = account_jobs.apply_account_registration(spark, mid_dir, out)
    assert again.count() == len(accepted)
    total = sinks.read_output(spark, out, "accounts").count()
    assert total == duck_rows(mid_dir, "SELECT COUNT(*) FROM accounts")[0][0] + len(accepted)


def test_erasure_removes_accounts_and_roles(spark, mid_dir):
    out = fresh_work_dir(spark, "erasure-test")
    outcome = account_jobs.apply_account_erasure(spark, mid_dir, out).collect()
    gone = {r.account_id for r in outcome if r.ok}
    left = {r.id for r in sinks.read_output(spark, out, "accounts").collect()}
    assert not gone & left
    links = sinks.read_output(spark, out, "account_roles").collect()
    assert not {r.user_id for r in links} & gone
    assert len(left) + len(gone) == duck_rows(mid_dir, "SELECT COUNT(*) FROM accounts")[0][0]


def test_statistics_export_documents(spark, mid_dir):
    root = fresh_work_dir(spark, "export-test")
    docs = {r.report: r for r in
            reports.publish_statistics(spark, mid_dir, root, "run-1").collect()}
    products = json.loads(docs["product_statistics"].document)["statistics"]
    expected = duck_rows(mid_dir, reports.PRODUCT_STATISTICS_SQL)
    assert sorted((p["name"], p["sold"], p["waiting"]) for p in products) == sorted(expected)
    assert docs["product_statistics"].entries == len(expected)
    names = json.loads(docs["category_statistics"].document)["statistics"]
    ranked = sorted(duck_rows(mid_dir, reports.CATEGORY_STATISTICS_SQL))
    assert names == [r[1] for r in ranked]
    text = spark.read.text(
        sinks.output_path(spark, f"{root}/run-1", "category_statistics.json")).collect()[0][0]
    assert json.loads(text)["statistics"] == names
    assert reports.latest_statistics_run(spark, root) == "run-1"


def test_order_history_documents(spark, small_dir, monkeypatch):
    from kartwheel.plans import order_jobs
    monkeypatch.setattr(order_jobs, "DOCUMENT_ORDERS", 7)  # so that the largest customers need several parts
    out = fresh_work_dir(spark, "history-export-test")
    orders = order_jobs.export_order_history(spark, small_dir, out)
    rows = orders.collect()
    assert_same_rows(rows, duck_rows(small_dir, order_jobs.ORDER_HISTORY_SQL))
    expected = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.order_id):
        expected[r.email.lower()].append({
            "products": [p.asDict() for p in r.products], "price": r.price, "status": r.status,
            "timestamp": r.timestamp.isoformat(timespec="microseconds")})
    folder = sinks.output_path(spark, out, "documents.json").removeprefix("file:")
    documents = [json.loads(line) for x in Path(folder).glob("part-*") for line in x.read_text().splitlines()]
    found = defaultdict(list)
    for d in sorted(documents, key=lambda d: d["part"]):
        assert len(d["orders"]) == 7 or d["part"] == d["parts"]
        found[d["email"]] += d["orders"]
    assert found == expected
    assert len(documents) == sum(-(-len(x) // 7) for x in expected.values()) > len(expected)


def test_only_large_customers_orders_are_placed(spark, small_dir, monkeypatch):
    from kartwheel.plans import order_jobs
    placed = []

    def counting(df, *args):
        placed.append(df.count())
        return with_running_sum(df, *args)

    monkeypatch.setattr(order_jobs, "DOCUMENT_ORDERS", 7)
    monkeypatch.setattr(order_jobs, "with_running_sum", counting)
    order_jobs.export_order_history(spark, small_dir)
    assert placed == [duck_rows(small_dir, "SELECT SUM(n) FROM (SELECT COUNT(*) AS n FROM shop_orders "
                                           "GROUP BY LOWER(email) HAVING n > 7)")[0][0]]


def test_unfinished_attempt_is_left_alone(spark):
    out = fresh_work_dir(spark, "attempts-test")
    partial, path = sinks.new_attempt(out)
    spark.range(3).write.parquet(f"{path}/numbers.parquet")  # a run stopped before committing
    assert not sinks.is_committed(spark, out)
    sinks.write_tables(spark, {"numbers": spark.range(5)}, out)
    assert sinks.read_output(spark, out, "numbers").count() == 5
    assert spark.read.parquet(f"{path}/numbers.parquet").count() == 3
    sinks.write_tables(spark, {"numbers": spark.range(7)}, out)  # a late duplicate run
    assert sinks.read_output(spark, out, "numbers").count() == 5
