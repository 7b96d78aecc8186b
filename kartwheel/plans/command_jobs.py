"""Order-command jobs: pick-up and delivery outcomes, new statuses and settled counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kartwheel.operators import commands as cmd
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.tables import Shop, read_log


def _parsed(spark: SparkSession, tables_dir: str, action: str | None = None) -> DataFrame:
    log = read_log(spark, tables_dir, "order_commands")
    if action is not None:
        log = log.where(F.col("action") == action)
    return cmd.parse_commands(log)


def pick_up_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pick-up commands alone, applied in order to the stored orders."""
    shop = Shop.load(spark, tables_dir)
    return cmd.replay(_parsed(spark, tables_dir, "pick_up"), shop.orders) \
        .select("seq", "order_id", "ok", "error")


def delivery_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery confirmations alone, applied in order to the stored orders."""
    shop = Shop.load(spark, tables_dir)
    return cmd.replay(_parsed(spark, tables_dir, "deliver"), shop.orders) \
        .select("seq", "order_id", "ok", "error")


def settled_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product counters after every successful delivery of the command log."""
    shop = Shop.load(spark, tables_dir)
    outcomes = cmd.replay(_parsed(spark, tables_dir), shop.orders)
    return cmd.settle_counters(shop.product, shop.lines, outcomes)


def courier_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful pick-ups per courier e-mail and day."""
    shop = Shop.load(spark, tables_dir)
    return cmd.courier_workload(cmd.replay(_parsed(spark, tables_dir), shop.orders))


def write_order_commands(spark: SparkSession, shop: Shop, log: DataFrame, out_dir: str) -> None:
    """Apply a command log to ``shop`` and write ``shop_orders``, ``product`` and ``outcome``.

    A committed ``out_dir`` is left as it is, so a restarted run applies nothing twice.
    """
    if not sinks.is_committed(spark, out_dir):
        outcomes = cmd.replay(cmd.parse_commands(log), shop.orders)
        sinks.write_tables(spark, {"outcome": outcomes.drop("start_status", "first_pick_up",
                                                            "first_delivery")}, out_dir + "/stage")
        written = sinks.read_output(spark, out_dir + "/stage", "outcome")
        settled = cmd.settle_counters(shop.product, shop.lines, written) \
            .join(shop.product.select("id", "name", "price"), "id") \
            .select("id", "name", "price", "sold", "waiting")
        sinks.write_tables(spark, {
            "outcome": written.select("seq", "order_id", "ok", "error", "status_after"),
            "shop_orders": cmd.final_statuses(shop.orders, written).drop("last_seq"),
            "product": settled,
        }, out_dir)


def apply_order_commands(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply the whole stored command log (see :func:`write_order_commands`)."""
    write_order_commands(spark, Shop.load(spark, tables_dir), read_log(spark, tables_dir, "order_commands"), out_dir)
    return sinks.read_output(spark, out_dir, "outcome")


def order_command_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the command log to the stored orders; one outcome row per command."""
    return apply_order_commands(spark, tables_dir, fresh_work_dir(spark, "order-commands"))
