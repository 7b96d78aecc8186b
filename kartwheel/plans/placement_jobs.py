"""Order-request jobs: parse, judge, price and place the logged order requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartwheel.operators import orders as ops
from kartwheel.session import checkpointed, fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.tables import Shop, read_log


def order_requests_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per requested item with its raw JSON types."""
    return ops.order_requests_parsed(read_log(spark, tables_dir, "order_requests"))


def order_request_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accept or reject each logged order request with the shop's first error."""
    shop = Shop.load(spark, tables_dir)
    return ops.order_request_verdicts(read_log(spark, tables_dir, "order_requests"),
                                      shop.product).select("seq", "accepted", "error")


def placed_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the accepted requests create, priced at current product prices."""
    shop = Shop.load(spark, tables_dir)
    return ops.accepted_lines(read_log(spark, tables_dir, "order_requests"), shop.product)


def reserved_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product counters once the accepted requests reserve their quantities."""
    shop = Shop.load(spark, tables_dir)
    lines = ops.accepted_lines(read_log(spark, tables_dir, "order_requests"), shop.product)
    return ops.reserve_counters(shop.product, lines)


def write_order_placement(spark: SparkSession, shop: Shop, requests: DataFrame, out_dir: str) -> None:
    """Place every accepted request and write the changed tables below ``out_dir``.

    Writes ``shop_orders_added`` and ``order_product_added`` (rows appended to
    the stored tables), ``product`` (new waiting counters) and ``outcome``.
    Rejected requests write nothing. Rerunning with the same ``out_dir``
    reuses a committed result instead of placing anything twice.
    """
    if not sinks.is_committed(spark, out_dir):
        judged = ops.judge_order_requests(requests, shop.product, materialise=True)
        verdicts = judged[0]
        lines = ops.accepted_lines(requests, shop.product, judged).transform(checkpointed)
        placed = ops.place_orders(verdicts, lines, shop.orders, shop.lines)
        sinks.write_tables(spark, {
            "outcome": placed["outcome"],
            "shop_orders_added": placed["orders"],
            "order_product_added": placed["lines"],
            "product": ops.reserve_counters(shop.product, lines).join(
                shop.product.select("id", "name", "price"), "id")
            .select("id", "name", "price", "sold", "waiting"),
        }, out_dir)


def apply_order_placement(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Place every accepted stored request (see :func:`write_order_placement`)."""
    write_order_placement(spark, Shop.load(spark, tables_dir), read_log(spark, tables_dir, "order_requests"), out_dir)
    return sinks.read_output(spark, out_dir, "outcome")


def order_placement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place all accepted order requests; one outcome row per request."""
    return apply_order_placement(spark, tables_dir, fresh_work_dir(spark, "order-placement"))
