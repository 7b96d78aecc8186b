"""The account log against a model that applies one request at a time. All accounts and credentials are made up."""

from __future__ import annotations

import random

from kartwheel.operators import accounts as acc
from kartwheel.operators.account_log import accounts_after, replay_account_log
from kartwheel.plans import account_jobs
from kartwheel.sources import sinks

ACCOUNTS = "id long, forename string, surname string, email string, password string"
ROLES = "id long, user_id long, role_id long"
REQUESTS = "seq long, ts timestamp, route string, forename string, surname string, email string, password string"
ROUTE_ROLES = {"register_customer": 2, "register_courier": 3}


def replay_model(requests, accounts):
    """``{seq: error}`` and the accounts left as ``[(e-mail, password, role or None)]``, oldest first."""
    state = [(a[0], a[3].lower(), a[4], None) for a in sorted(accounts)]
    errors = {}
    for seq, _, route, forename, surname, email, password in sorted(requests):
        here = [a for a in state if a[1] == (email or "").lower()]
        error = None
        if route in ROUTE_ROLES:
            missing = [n for n, x in (("forename", forename), ("surname", surname), ("email", email),
                                      ("password", password)) if not x]
            if missing:
                error = f"Field {missing[0]} is missing."
            elif "@" not in email:
                error = "Invalid email."
            elif len(password) < 8:
                error = "Invalid password."
            elif here:
                error = "Email already exists."
            else:
                state.append((10**6 + seq, email.lower(), password, ROUTE_ROLES[route]))
        elif route == "login":
            if not email or not password:
                error = f"Field {'password' if email else 'email'} is missing."
            elif "@" not in email:
                error = "Invalid email."
            elif all(a[2] != password for a in here):
                error = "Invalid credentials."
        elif route == "delete":
            if here:
                state.remove(here[0])
            else:
                error = "Unknown user."
        else:
            continue
        errors[seq] = error
    return errors, sorted((a[1], a[2], a[3]) for a in state if a[3]), {a[0] for a in state if not a[3]}


def test_replay_equals_one_request_at_a_time(spark):
    rng = random.Random(3)
    emails = [f"{x}@shop.example" for x in "abcdefgh"]
    stored = [(i + 10, "A", "B", rng.choice(emails[:5]).title(), f"password{i % 2}") for i in range(9)]
    roles = [(i, 10 + i % 9, 2) for i in range(12)] + [(12, None, 1), (13, 15, None)]
    requests = []
    for seq in range(1500):
        email = rng.choice([emails[0]] * 8 + emails + ["", None, "nobody"])  # the first one is very busy
        email = email.upper() if email and rng.random() < .3 else email
        route = rng.choice([*ROUTE_ROLES, "login", "login", "delete", "refresh"])
        requests.append((seq, None, route, rng.choice("CCCC") or None, rng.choice(["D", "D", "D", ""]), email,
                         rng.choice(["password0", "password1", "password2", "short", None])))
    accounts, links = spark.createDataFrame(stored, ACCOUNTS), spark.createDataFrame(roles, ROLES)
    outcomes = replay_account_log(spark.createDataFrame(requests, REQUESTS), accounts).cache()
    errors, added, kept = replay_model(requests, stored)
    assert {r.seq: r.error for r in outcomes.collect()} == errors
    assert all(r.accepted == (r.error is None) for r in outcomes.collect())

    after = accounts_after(outcomes, accounts, links)
    left, left_roles = after["accounts"].collect(), after["account_roles"].collect()
    role_of = {r.user_id: r.role_id for r in left_roles}
    assert len({r.id for r in left}) == len(left) and len({r.id for r in left_roles}) == len(left_roles)
    assert {r.id for r in left if r.id < 100 and r.id in {s[0] for s in stored}} == kept
    new = [r for r in left if r.id > max(s[0] for s in stored)]
    assert sorted((r.email.lower(), r.password, role_of[r.id]) for r in new) == added
    assert {r.id for r in left_roles if r.id < 14} == {i for i, user, _ in roles if user is None or user in kept}
    count = {kind: sum(e is None for s, e in errors.items() if requests[s][2] in kind)
             for kind in (tuple(ROUTE_ROLES), ("delete",))}
    assert len(left) == len(stored) + count[tuple(ROUTE_ROLES)] - count[("delete",)]


def test_stored_logs_and_restart(spark, odd_dir, tmp_path):
    out = str(tmp_path / "log")
    first = account_jobs.apply_account_log(spark, odd_dir, out)
    again = account_jobs.apply_account_log(spark, odd_dir, out)
    assert first.count() == first.select("seq").distinct().count() and first.inputFiles() == again.inputFiles()
    before = account_jobs.Accounts.load(spark, odd_dir).accounts.count()
    done = {(r.route, r.accepted): r["count"] for r in first.groupBy("route", "accepted").count().collect()}
    made = done.get(("register_customer", True), 0) + done.get(("register_courier", True), 0)
    assert sinks.read_output(spark, out, "accounts").count() == before + made - done.get(("delete", True), 0)


def test_two_accounts_for_one_email_give_one_row_per_request(spark):
    accounts = spark.createDataFrame([(5, "A", "B", "x@shop.example", "password1"), (3, "A", "B", "X@shop.example", "password1"),
                                      (4, "A", "B", "x@shop.example", "password2")], ACCOUNTS)
    roles = spark.createDataFrame([(1, 3, 2), (2, 5, 3)], ROLES)
    log = spark.createDataFrame([(1, None, "login", None, None, "x@shop.example", "password1"),
                                 *[(i, None, "delete", None, None, "X@SHOP.example", None) for i in range(2, 6)]], REQUESTS)
    assert [(r.seq, r.account_id) for r in acc.login_verdicts(log, accounts).collect()] == [(1, 3)]
    assert [(r.seq, r.ok, r.account_id) for r in acc.account_erasure(log, accounts).orderBy("seq").collect()] == [
        (2, True, 3), (3, True, 4), (4, True, 5), (5, False, None)]
    calls = spark.createDataFrame([(1, None, "x@shop.example", "search"), (2, None, "x@shop.example", "pick_up_order"),
                                   (3, None, "x@shop.example", "update")], "seq long, ts timestamp, email string, route string")
    audit = acc.access_audit(calls, acc.account_profiles(accounts, roles)).orderBy("seq").collect()
    assert [(r.seq, r.allowed) for r in audit] == [(1, True), (2, True), (3, False)]
