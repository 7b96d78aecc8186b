"""The nightly close: equal to its steps one by one, published as a whole, resumed without repeating."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from kartwheel.plans import command_jobs, shop_close
from kartwheel.sources import sinks
from kartwheel.sources.tables import Shop


def units(shop: Shop) -> int:
    """Units on lines whose order and product exist."""
    return (shop.lines.join(shop.orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .join(shop.product.select(F.col("id").alias("product_id")), "product_id", "left_semi").agg(F.sum("quantity")).first()[0])


def test_close_resumes_and_publishes_all_or_nothing(spark, odd_dir, tmp_path, monkeypatch):
    out = str(tmp_path / "close")

    def stopped(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:  # stops after the orders are placed
        patch.setattr(shop_close, "write_catalog_import", stopped)
        with pytest.raises(RuntimeError):
            shop_close.close_shop(spark, odd_dir, out)
    assert not sinks.is_committed(spark, out)
    with monkeypatch.context() as patch:  # stops with all tables written, but not the reports
        patch.setattr(shop_close, "statistics_documents", stopped)
        with pytest.raises(RuntimeError):
            shop_close.close_shop(spark, odd_dir, out)
    with pytest.raises(FileNotFoundError):
        shop_close.published_shop(spark, out)
    placed = sinks.committed_attempt(spark, f"{out}/requests")
    path = shop_close.close_shop(spark, odd_dir, out)
    assert path == shop_close.close_shop(spark, odd_dir, out)
    assert sinks.committed_attempt(spark, f"{out}/requests") == placed  # nothing was placed again

    before, after = Shop.load(spark, odd_dir), Shop.load(spark, path)
    for name, field in shop_close.TABLES.items():
        table = getattr(after, field)
        assert table.count() == table.select("id").distinct().count() >= getattr(before, field).count(), name
    requested = sinks.read_output(spark, f"{out}/requests", "order_product_added").agg(F.sum("quantity")).first()[0]
    assert requested and units(after) == units(before) + requested
    # Commands reach only orders stored at the start, so they equal the command job alone.
    alone = Counter(map(tuple, command_jobs.order_command_replay(spark, odd_dir).collect()))
    assert Counter(map(tuple, spark.read.parquet(f"{path}/commands_outcome.parquet").collect())) == alone
    documents = {r.report: r.entries for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
    assert set(documents) == {"product_statistics", "category_statistics"} and all(documents.values())

    rows = shop_close.stock_by_name(after).collect()
    names = Counter(r.name for r in after.product.collect())
    assert {r.name: r.products for r in rows} == names and len(rows) == len(names)
    assert sum(r.delivered + r.outstanding for r in rows) == units(after)
    assert sum(r.waiting for r in rows) == after.product.agg(F.sum("waiting")).first()[0]
