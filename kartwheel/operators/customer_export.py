"""Everything the shop holds on each customer, as one nested row per e-mail."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwheel.functions.text import lower_key

KINDS = {
    "accounts": "array<struct<id:bigint,forename:string,surname:string,roles:array<string>>>",
    "orders": "array<struct<products:array<struct<categories:array<string>,name:string,price:double,quantity:bigint>>,"
              "price:double,status:string,timestamp:timestamp>>",
    "requests": "array<struct<ts:timestamp,route:string,query:string>>",
}


def customer_documents(profiles: DataFrame, history: DataFrame, log: DataFrame) -> DataFrame:
    """``email, accounts, orders, requests`` for each lower-cased e-mail in any of the tables.

    ``profiles`` are accounts with their roles, ``history`` orders in the
    shop's status form, ``log`` the shop requests without copies. Rows are in
    the order of their ids. Nothing is joined: every table is turned into rows
    of the same shape, which are gathered once by e-mail. A customer is one row
    in the end, so all that is known of one must fit in a task.
    """
    product = F.transform("products", lambda p: F.struct(*[p[x].alias(x) for x in ("categories", "name", "price", "quantity")]))
    parts = {
        "accounts": profiles.select("email", F.struct("id", F.struct("id", "forename", "surname", "roles").alias("x")).alias("accounts")),
        "orders": history.select("email", F.struct(F.col("order_id").alias("id"), F.struct(
            product.alias("products"), "price", "status", "timestamp").alias("x")).alias("orders")),
        "requests": log.select("email", F.struct(F.col("seq").alias("id"), F.struct("ts", "route", "query").alias("x")).alias("requests")),
    }
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts.values())
    gathered = rows.where(F.col("email").isNotNull()).groupBy(lower_key("email").alias("email")) \
        .agg(*[F.array_sort(F.collect_list(name), lambda a, b: F.when(a["id"] < b["id"], -1).when(a["id"] > b["id"], 1).otherwise(0))
               .alias(name) for name in KINDS])
    return gathered.select("email", *[F.transform(name, lambda x: x["x"]).cast(kind).alias(name) for name, kind in KINDS.items()])


def as_json(documents: DataFrame) -> DataFrame:
    """``value``: each row as a JSON document with times in ISO 8601 form and nulls kept."""
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
    return documents.select(F.to_json(F.struct(*documents.columns), options).alias("value"))
