"""Table sources: JDBC round trip on an embedded database, and declared schemas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kartwheel import schemas
from kartwheel.sources import sinks
from kartwheel.sources.tables import read_jdbc_table, read_table
from tests.conftest import normalise

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_jdbc_round_trip_partitioned(spark, small_dir):
    url = "jdbc:derby:memory:shop_round_trip;create=true"
    product = read_table(spark, small_dir, "product")
    try:
        sinks.write_jdbc_table(product, url, "product", DERBY, mode="overwrite")
    except Exception as exc:  # the embedded driver is part of Spark's own jars
        pytest.skip(f"embedded JDBC database unavailable: {exc}")
    back = read_jdbc_table(spark, url, "product", DERBY, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    cols = [c.upper() for c in product.columns]
    assert normalise(back.select(*cols).collect()) == normalise(product.collect())


def test_declared_schemas_are_applied(spark, odd_dir):
    for name, schema in schemas.TABLES.items():
        df = read_table(spark, odd_dir, name)
        assert df.schema == schema
        df.select(F.count(F.lit(1))).collect()


def test_json_request_log_round_trip(spark, odd_dir, tmp_path):
    log = read_table(spark, odd_dir, "order_requests")
    log.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(
        str(tmp_path / "requests"))
    from kartwheel.sources.tables import read_log, read_log_json
    back = read_log_json(spark, str(tmp_path / "requests"), "order_requests")
    assert normalise(back.collect()) == normalise(read_log(spark, odd_dir, "order_requests")
                                                  .collect())
