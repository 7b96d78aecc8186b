"""The whole account log applied in order: each request sees the accounts left by earlier ones.

Requests only interact through the accounts of one e-mail. If ``k`` stored
accounts share it, the first ``k`` deletions remove them in the order of their
ids, and nobody can register before. From then on, the e-mail has one account
or none: the first valid registration after a deletion makes one, and the next
deletion ends it. So the number of earlier deletions and the first valid
registration since the last one tell what any request finds. Both come from
running sums and grouped minimums, and a very busy e-mail stays spread over
tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kartwheel.functions.ordering import with_global_index, with_running_sum
from kartwheel.functions.text import is_blank, lower_key, valid_email
from kartwheel.operators.accounts import REGISTRATION_ROUTES, ROLE_IDS, registration_error, registration_role
from kartwheel.session import checkpointed

ROUTES = (*REGISTRATION_ROUTES, "login", "delete")


def accounts_by_email(accounts: DataFrame) -> DataFrame:
    """``_key, _stored``: the accounts of each lower-cased e-mail as ``id, password`` by ascending id.

    The account service lets an e-mail register once, so a row holds one
    account, or the few that share an e-mail after an import.
    """
    return (accounts.where(F.col("email").isNotNull()).groupBy(lower_key("email").alias("_key"))
            .agg(F.array_sort(F.collect_list(F.struct("id", "password"))).alias("_stored")))


def replay_account_log(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """``seq, route, accepted, error, account_id, made_by`` and the request's fields.

    Routes other than registration, login and deletion are left out. An
    accepted login or deletion names the account it found: ``account_id`` if it
    was stored at the start, else ``made_by``, the ``seq`` of its registration.
    """
    known = (requests.where(F.col("route").isin(*ROUTES)).withColumn("_key", lower_key("email"))
             .withColumn("role", registration_role()).withColumn("rule_error", registration_error()))
    is_new = F.col("route").isin(*REGISTRATION_ROUTES)
    log = with_running_sum(known, ["_key"], [F.col("seq")], (F.col("route") == "delete").cast("long"),
                           "_deleted", "_deletions")

    free = F.col("_deleted") >= F.coalesce(F.size("_stored"), F.lit(0))
    log = log.join(accounts_by_email(accounts), "_key", "left")
    made = (log.where(is_new & F.col("rule_error").isNull() & free).groupBy("_key", "_deleted")
            .agg(F.min_by(F.struct("seq", "password"), "seq").alias("_made")))
    log = log.join(made, ["_key", "_deleted"], "left")

    # What the request finds: a stored account, or one that the log has made.
    left = F.filter("_stored", lambda a, i: (i >= F.col("_deleted"))
                    & ((F.col("route") == "delete") | (a["password"] == F.col("password"))))
    stored = F.when(~free, F.get(left, F.lit(0))["id"])
    own = (F.col("_made.seq") < F.col("seq")) & (
        (F.col("route") == "delete") | (F.col("_made.password") == F.col("password")))
    made_by = F.when(own, F.col("_made.seq"))
    found = stored.isNotNull() | made_by.isNotNull()
    error = (F.when(is_new, F.coalesce(
        "rule_error", F.when(~F.coalesce(F.col("_made.seq") == F.col("seq"), F.lit(False)), "Email already exists.")))
        .when(F.col("route") == "delete", F.when(~found, "Unknown user."))
        .when(is_blank("email"), "Field email is missing.")
        .when(is_blank("password"), "Field password is missing.")
        .when(~valid_email("email"), "Invalid email.")
        .when(~found, "Invalid credentials."))
    return log.withColumn("error", error).select(
        "seq", "route", F.col("error").isNull().alias("accepted"), "error",
        F.when(F.col("error").isNull() & ~is_new, stored).alias("account_id"),
        F.when(F.col("error").isNull() & ~is_new, made_by).alias("made_by"),
        "forename", "surname", "email", "password", "role")


def accounts_after(outcomes: DataFrame, accounts: DataFrame, roles: DataFrame) -> dict[str, DataFrame]:
    """``accounts`` and ``account_roles`` as they stand after the last request.

    New ids continue after the largest stored ones in the order of the log.
    They also count accounts that the log has deleted again, so an id never
    names two people. A deleted account takes its role links with it.
    """
    next_account = F.coalesce(accounts.agg(F.max("id")).scalar(), F.lit(0)) + 1
    next_role = F.coalesce(roles.agg(F.max("id")).scalar(), F.lit(0)) + 1
    role_ids = F.create_map(*[F.lit(x) for pair in ROLE_IDS.items() for x in pair])
    gone = outcomes.where((F.col("route") == "delete") & F.col("accepted"))
    added = with_global_index(
        outcomes.where(F.col("accepted") & F.col("route").isin(*REGISTRATION_ROUTES)), [F.col("seq")], "_place", start=0)
    added = (added.join(gone.select(F.col("made_by").alias("seq")), "seq", "left_anti")
             .select((next_account + F.col("_place")).alias("id"), (next_role + F.col("_place")).alias("link"),
                     "forename", "surname", "email", "password", role_ids[F.col("role")].cast("long").alias("role_id"))
             .transform(checkpointed))
    gone = gone.select(F.col("account_id").alias("id")).where(F.col("id").isNotNull())
    return {
        "accounts": accounts.join(gone, "id", "left_anti").unionByName(added.select(*accounts.columns)),
        "account_roles": roles.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_anti").unionByName(
            added.select(F.col("link").alias("id"), F.col("id").alias("user_id"), "role_id")),
    }
