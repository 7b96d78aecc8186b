"""Bucketed shop tables: the line-to-order join runs without a shuffle and gives the same report."""

from __future__ import annotations

import uuid

from kartwheel.operators import statistics as stats
from kartwheel.plans import command_jobs, order_jobs, reports
from kartwheel.sources.tables import Shop, save_bucketed_shop
from tests.conftest import normalise


def test_bucketed_tables_join_without_exchange(spark, small_dir):
    database = f"shop_{uuid.uuid4().hex[:8]}"
    location = save_bucketed_shop(spark, small_dir, database, buckets=4)
    bucketed = Shop.from_catalog(spark, database)
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stats.units_by_product(bucketed.lines, bucketed.orders)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        join_part = plan.split("SortMergeJoin")[1]
        assert "Exchange hashpartitioning(order_id" not in join_part
        assert "Exchange hashpartitioning(id" not in join_part
        plain = Shop.load(spark, small_dir)
        assert normalise(stats.product_statistics(bucketed.product, bucketed.lines,
                                                  bucketed.orders).collect()) == \
            normalise(stats.product_statistics(plain.product, plain.lines, plain.orders)
                      .collect())
        for job in (reports.product_statistics, order_jobs.daily_sales,
                    command_jobs.order_command_replay):
            assert normalise(job(spark, location).collect()) == \
                normalise(job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
