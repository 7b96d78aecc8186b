"""Declared schemas of the stored shop tables and the raw request logs.

Tables are read with these schemas rather than inferred ones, so a file whose
columns drift fails at the scan instead of producing wrong joins later.
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PRODUCT = _schema(("id", LongType()), ("name", StringType()), ("price", DoubleType()),
                  ("sold", LongType()), ("waiting", LongType()))
CATEGORY = _schema(("id", LongType()), ("name", StringType()))
PRODUCT_CATEGORY = _schema(("id", LongType()), ("product_id", LongType()),
                           ("category_id", LongType()))
SHOP_ORDERS = _schema(("id", LongType()), ("price", DoubleType()), ("status", StringType()),
                      ("timestamp", TimestampType()), ("email", StringType()))
ORDER_PRODUCT = _schema(("id", LongType()), ("order_id", LongType()),
                        ("product_id", LongType()), ("quantity", LongType()))
ACCOUNTS = _schema(("id", LongType()), ("forename", StringType()), ("surname", StringType()),
                   ("email", StringType()), ("password", StringType()))
ACCOUNT_ROLES = _schema(("id", LongType()), ("user_id", LongType()), ("role_id", LongType()))

CATALOG_UPLOADS = _schema(("upload_id", LongType()), ("ts", TimestampType()),
                          ("email", StringType()), ("content", BinaryType()))
ORDER_REQUESTS = _schema(("seq", LongType()), ("ts", TimestampType()),
                         ("email", StringType()), ("body", StringType()))
ORDER_COMMANDS = _schema(("seq", LongType()), ("ts", TimestampType()), ("action", StringType()),
                         ("email", StringType()), ("body", StringType()))
AUTH_REQUESTS = _schema(("seq", LongType()), ("ts", TimestampType()), ("route", StringType()),
                        ("forename", StringType()), ("surname", StringType()),
                        ("email", StringType()), ("password", StringType()))
ACCESS_LOG = _schema(("seq", LongType()), ("ts", TimestampType()), ("email", StringType()),
                     ("route", StringType()), ("query", StringType()))

TABLES: dict[str, StructType] = {
    "product": PRODUCT,
    "category": CATEGORY,
    "product_category": PRODUCT_CATEGORY,
    "shop_orders": SHOP_ORDERS,
    "order_product": ORDER_PRODUCT,
    "accounts": ACCOUNTS,
    "account_roles": ACCOUNT_ROLES,
    "catalog_uploads": CATALOG_UPLOADS,
    "order_requests": ORDER_REQUESTS,
    "order_commands": ORDER_COMMANDS,
    "auth_requests": AUTH_REQUESTS,
    "access_log": ACCESS_LOG,
}

# Request logs: ``seq`` is the arrival order, redelivered requests repeat a row.
REQUEST_LOGS = ("order_requests", "order_commands", "auth_requests", "access_log")

# Columns each stored table promises never to leave empty.
NOT_NULL: dict[str, tuple[str, ...]] = {
    "product": ("id", "name", "price", "sold", "waiting"),
    "category": ("id", "name"),
    "product_category": ("id", "product_id", "category_id"),
    "shop_orders": ("id", "price", "status", "timestamp", "email"),
    "order_product": ("id", "order_id", "product_id", "quantity"),
    "accounts": ("id", "forename", "surname", "email", "password"),
    "account_roles": ("id",),
}

# Order states, in the only order an order may move through them.
ORDER_STATES = ("CREATED", "PENDING", "COMPLETE")

# Role ids of the account service and their names.
ROLE_NAMES = {1: "owner", 2: "customer", 3: "courier"}
