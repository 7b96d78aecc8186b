"""Account service rules as table operators: registration, login, erasure, roles, access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kartwheel.functions.ordering import with_global_index, with_running_sum
from kartwheel.functions.text import (MAX_FIELD_LENGTH, is_blank, lower_key,
                                      valid_email)
from kartwheel.functions.timeutil import utc_hour
from kartwheel.schemas import ROLE_NAMES

REGISTRATION_ROUTES = {"register_customer": "customer", "register_courier": "courier"}
ROLE_IDS = {name: rid for rid, name in ROLE_NAMES.items()}

# Roles allowed to call each shop route.
ROUTE_POLICY = {
    "update": ["owner"],
    "product_statistics": ["owner"],
    "category_statistics": ["owner"],
    "product_statistics_no_spark": ["owner"],
    "category_statistics_no_spark": ["owner"],
    "search": ["customer"],
    "order": ["customer"],
    "status": ["customer"],
    "delivered": ["customer"],
    "orders_to_deliver": ["courier"],
    "pick_up_order": ["courier"],
}


def role_table(spark: SparkSession) -> DataFrame:
    """``role_id, role``: the three roles of the account service (a fixed, tiny table)."""
    return spark.createDataFrame(sorted(ROLE_NAMES.items()), "role_id long, role string")


def policy_table(spark: SparkSession) -> DataFrame:
    """``route, permitted``: roles allowed per shop route (a fixed, tiny table)."""
    return spark.createDataFrame(sorted(ROUTE_POLICY.items()), "route string, permitted array<string>")


def account_profiles(accounts: DataFrame, roles: DataFrame) -> DataFrame:
    """``id, email, forename, surname, roles``: each account with its sorted role names.

    Role rows with a null or unknown role or a null account are ignored.
    """
    spark = accounts.sparkSession
    named = (roles.where(F.col("user_id").isNotNull())
             .join(F.broadcast(role_table(spark)), "role_id")
             .groupBy(F.col("user_id").alias("id"))
             .agg(F.array_sort(F.collect_set("role")).alias("roles")))
    return (accounts.select("id", "email", "forename", "surname")
            .join(named, "id", "left")
            .select("id", "email", "forename", "surname",
                    F.coalesce("roles", F.array().cast("array<string>")).alias("roles")))


def account_role_anomalies(accounts: DataFrame, roles: DataFrame) -> DataFrame:
    """Role links and accounts that break the one-known-role-per-account shape."""
    known = F.col("role_id").isin(*ROLE_NAMES)
    r = roles.select(F.col("id").alias("row_id"), "user_id", "role_id")
    null_user = r.where(F.col("user_id").isNull()).select(F.lit("null_user").alias("kind"), "row_id",
                                                          "user_id")
    null_role = r.where(F.col("role_id").isNull()).select(F.lit("null_role").alias("kind"), "row_id",
                                                          "user_id")
    unknown = r.where(F.col("role_id").isNotNull() & ~known) \
        .select(F.lit("unknown_role").alias("kind"), "row_id", "user_id")
    dangling = (r.where(F.col("user_id").isNotNull())
                .join(accounts.select(F.col("id").alias("user_id")), "user_id", "left_anti")
                .select(F.lit("dangling_user").alias("kind"), "row_id", "user_id"))
    per_account = (r.where(F.col("user_id").isNotNull() & known)
                   .groupBy("user_id").agg(F.countDistinct("role_id").alias("n")))
    shaped = (accounts.select(F.col("id").alias("user_id"))
              .join(per_account, "user_id", "left")
              .withColumn("n", F.coalesce("n", F.lit(0))))
    no_role = shaped.where(F.col("n") == 0).select(
        F.lit("no_role").alias("kind"), F.lit(None).cast("long").alias("row_id"), "user_id")
    many = shaped.where(F.col("n") >= 2).select(
        F.lit("many_roles").alias("kind"), F.lit(None).cast("long").alias("row_id"), "user_id")
    return (null_user.unionByName(null_role).unionByName(unknown).unionByName(dangling)
            .unionByName(no_role).unionByName(many))


def login_verdicts(attempts: DataFrame, accounts: DataFrame) -> DataFrame:
    """``seq, accepted, error, account_id`` for each login attempt.

    Rules in order: e-mail missing, password missing, e-mail syntax, then a
    stored account with that e-mail (ignoring case) and exactly that password
    (the one with the smallest id, should several share both).
    """
    logins = attempts.where(F.col("route") == "login").select("seq", "ts", "email", "password")
    stored = (accounts.groupBy(lower_key("email").alias("_skey"), F.col("password").alias("_stored"))
              .agg(F.min("id").alias("account_id")))
    matched = (logins.withColumn("_key", lower_key("email"))
               .join(stored, (F.col("_key") == F.col("_skey"))
                     & (F.col("password") == F.col("_stored")), "left"))
    error = (F.when(is_blank("email"), "Field email is missing.")
             .when(is_blank("password"), "Field password is missing.")
             .when(~valid_email("email"), "Invalid email.")
             .when(F.col("account_id").isNull(), "Invalid credentials."))
    return matched.select(
        "seq", "ts", "email", "password", error.isNull().alias("accepted"), error.alias("error"),
        F.when(error.isNull(), F.col("account_id")).alias("account_id"))


def login_failure_bursts(verdicts: DataFrame, threshold: int = 5) -> DataFrame:
    """``email, hour, failures, distinct_passwords`` for (e-mail, UTC hour) with >= threshold failures."""
    failed = verdicts.where(~F.col("accepted") & F.col("email").isNotNull()
                            & (F.col("email") != ""))
    return (failed.groupBy(lower_key("email").alias("email"),
                           utc_hour("ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("failures"),
                 F.countDistinct("password").alias("distinct_passwords"))
            .where(F.col("failures") >= threshold))


def registration_error() -> Column:
    """The first field rule that a registration breaks, before its e-mail is looked up."""
    return F.when(is_blank("forename"), "Field forename is missing.") \
        .when(is_blank("surname"), "Field surname is missing.") \
        .when(is_blank("email"), "Field email is missing.") \
        .when(is_blank("password"), "Field password is missing.") \
        .when(F.length("forename") > MAX_FIELD_LENGTH, "Invalid forename.") \
        .when(F.length("surname") > MAX_FIELD_LENGTH, "Invalid surname.") \
        .when(~valid_email("email"), "Invalid email.") \
        .when((F.length("password") < 8) | (F.length("password") > MAX_FIELD_LENGTH),
              "Invalid password.")


def registration_role() -> Column:
    """The role that a registration route gives; null for other routes."""
    routes = F.create_map(*[F.lit(x) for kv in REGISTRATION_ROUTES.items() for x in kv])
    return F.try_element_at(routes, F.col("route"))


def registration_checks(requests: DataFrame) -> DataFrame:
    """Registration rows with their ``role`` and the first failing field rule (``rule_error``)."""
    return (requests.where(F.col("route").isin(*REGISTRATION_ROUTES))
            .withColumn("role", registration_role()).withColumn("rule_error", registration_error()))


def registration_verdicts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``seq, accepted, error, role`` plus the registration fields.

    A row passing the field rules is accepted unless its e-mail (ignoring
    case) is stored or was taken by an earlier accepted row. Among rows that
    pass the field rules, the earliest per e-mail is the only one that can be
    accepted, so one grouped minimum replaces the sequential replay.
    """
    checked = registration_checks(requests).withColumn("_key", lower_key("email"))
    stored = accounts.select(lower_key("email").alias("_key")).distinct() \
        .withColumn("_stored", F.lit(True))
    first = (checked.where(F.col("rule_error").isNull())
             .groupBy("_key").agg(F.min("seq").alias("_first")))
    judged = (checked.join(stored, "_key", "left").join(first, "_key", "left"))
    error = F.coalesce(
        F.col("rule_error"),
        F.when(F.col("_stored") | (F.col("seq") != F.col("_first")), "Email already exists."))
    return judged.select("seq", "ts", "forename", "surname", "email", "password", "role",
                         error.isNull().alias("accepted"), error.alias("error"))


def account_erasure(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``seq, ok, error, account_id`` for delete requests applied in order.

    Each delete removes the stored account with its e-mail (ignoring case);
    should several share it, the one with the smallest id that is left. When
    none is left, it finds no account.
    """
    deletes = with_running_sum(
        requests.where(F.col("route") == "delete").select("seq", "email", lower_key("email").alias("_key")),
        ["_key"], [F.col("seq")], F.lit(1), "_place", "_deletes")
    same_email = Window.partitionBy("_key").orderBy("id")
    stored = (accounts.select("id", lower_key("email").alias("_key"))
              .select(F.col("id").alias("account_id"), "_key", (F.row_number().over(same_email) - 1).alias("_place")))
    judged = deletes.join(stored, ["_key", "_place"], "left")
    ok = F.col("account_id").isNotNull()
    return judged.select("seq", ok.alias("ok"), F.when(~ok, F.lit("Unknown user.")).alias("error"), "account_id")


def access_audit(log: DataFrame, profiles: DataFrame,
                 policy: DataFrame | None = None) -> DataFrame:
    """``seq, ts, email, route, allowed``: does the caller hold a role permitted for the route?

    Callers are matched by e-mail ignoring case; a null e-mail, an unknown
    caller or a caller without roles is not allowed. Accounts that share an
    e-mail lend the caller all their roles. ``policy`` (``route,
    permitted`` role names) defaults to the shop's route table; it holds one
    row per route, so it is broadcast.
    """
    spark = log.sparkSession
    rules = policy if policy is not None else policy_table(spark)
    callers = (profiles.groupBy(lower_key("email").alias("_key"))
               .agg(F.flatten(F.collect_set("roles")).alias("roles")))
    judged = (log.select("seq", "ts", "email", "route")
              .withColumn("_key", lower_key("email"))
              .join(callers, "_key", "left")
              .join(F.broadcast(rules.select("route", "permitted")), "route", "left"))
    allowed = F.coalesce(F.arrays_overlap("roles", "permitted"), F.lit(False))
    return judged.select("seq", "ts", "email", "route", allowed.alias("allowed"))


def denied_access_summary(audited: DataFrame) -> DataFrame:
    """Per (e-mail, route): number of denied requests and their first and last time."""
    return (audited.where(~F.col("allowed"))
            .groupBy("email", "route")
            .agg(F.count(F.lit(1)).alias("denied"), F.min("ts").alias("first_ts"),
                 F.max("ts").alias("last_ts")))


def orders_without_account(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Orders whose e-mail matches no stored account, ignoring case."""
    keys = accounts.select(lower_key("email").alias("_key"))
    return (orders.withColumn("_key", lower_key("email"))
            .join(keys, "_key", "left_anti")
            .select("id", "email", "status", "price"))


def register_accounts(verdicts: DataFrame, accounts: DataFrame,
                      roles: DataFrame) -> dict[str, DataFrame]:
    """New ``accounts`` and ``account_roles`` rows for accepted registrations, plus the outcome.

    Ids continue after the largest stored ids in ``seq`` order, so a rerun
    assigns the same ids. The outcome never carries the password.
    """
    next_account = accounts.agg(F.max("id")).scalar()
    next_role = roles.agg(F.max("id")).scalar()
    accepted = verdicts.where(F.col("accepted")).select(
        "seq", "forename", "surname", "email", "password", "role")
    numbered = with_global_index(accepted, [F.col("seq")], "_position", start=0)
    numbered = (numbered
                .withColumn("account_id", F.coalesce(next_account, F.lit(0)) + 1 + F.col("_position"))
                .withColumn("role_row_id", F.coalesce(next_role, F.lit(0)) + 1 + F.col("_position")))
    role_ids = F.create_map(*[F.lit(x) for kv in ROLE_IDS.items() for x in kv])
    return {
        "outcome": numbered.select("seq", "account_id", "email", "role"),
        "accounts": numbered.select(F.col("account_id").alias("id"), "forename", "surname",
                                    "email", "password"),
        "account_roles": numbered.select(F.col("role_row_id").alias("id"),
                                         F.col("account_id").alias("user_id"),
                                         role_ids[F.col("role")].cast("long").alias("role_id")),
    }


def erase_accounts(outcomes: DataFrame, accounts: DataFrame,
                   roles: DataFrame) -> dict[str, DataFrame]:
    """Account tables without the deleted accounts and their role links."""
    gone = outcomes.where(F.col("ok")).select(F.col("account_id").alias("id"))
    return {
        "accounts": accounts.join(gone, "id", "left_anti"),
        "account_roles": roles.join(gone.withColumnRenamed("id", "user_id"), "user_id",
                                    "left_anti"),
    }
