"""Account jobs: profiles, role anomalies, logins, registrations, erasure and access audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kartwheel.operators import account_log
from kartwheel.operators import accounts as acc
from kartwheel.session import fresh_work_dir
from kartwheel.sources import sinks
from kartwheel.sources.tables import Accounts, read_log, read_table

# E-mail syntax of the service as a DuckDB regular expression (RE2 syntax).
_EMAIL_RE = (r"^[A-Za-z0-9](?:[A-Za-z0-9]|[./:;<=>?@\[\\\]^_][A-Za-z0-9])*"
             r"@[A-Za-z0-9-]+(?:\.[A-Za-z|]{2,})+$")

ACCOUNT_PROFILES_SQL = """
WITH r AS (
  SELECT user_id, list_sort(list_distinct(list(CASE role_id WHEN 1 THEN 'owner'
         WHEN 2 THEN 'customer' WHEN 3 THEN 'courier' END))) AS roles
  FROM account_roles WHERE user_id IS NOT NULL AND role_id IN (1, 2, 3) GROUP BY 1)
SELECT a.id, a.email, a.forename, a.surname, COALESCE(r.roles, []) AS roles
FROM accounts a LEFT JOIN r ON r.user_id = a.id
"""

ORDERS_WITHOUT_ACCOUNT_SQL = """
SELECT o.id, o.email, o.status, o.price FROM shop_orders o
WHERE LOWER(o.email) NOT IN (SELECT LOWER(email) FROM accounts)
"""

LOGIN_VERDICTS_SQL = f"""
WITH l AS (SELECT DISTINCT seq, email, password FROM auth_requests WHERE route = 'login'),
m AS (
  SELECT l.*, (SELECT MIN(a.id) FROM accounts a
               WHERE LOWER(a.email) = LOWER(l.email) AND a.password = l.password) AS acct
  FROM l),
e AS (
  SELECT seq, acct, CASE
    WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
    WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
    WHEN NOT (length(email) <= 256 AND regexp_full_match(email, '{_EMAIL_RE}'))
      THEN 'Invalid email.'
    WHEN acct IS NULL THEN 'Invalid credentials.' END AS error
  FROM m)
SELECT seq, error IS NULL AS accepted, error, CASE WHEN error IS NULL THEN acct END AS account_id
FROM e
"""

REGISTRATION_VERDICTS_SQL = f"""
WITH r AS (SELECT DISTINCT seq, route, forename, surname, email, password FROM auth_requests
           WHERE route IN ('register_customer', 'register_courier')),
c AS (
  SELECT *, CASE
    WHEN forename IS NULL OR forename = '' THEN 'Field forename is missing.'
    WHEN surname IS NULL OR surname = '' THEN 'Field surname is missing.'
    WHEN email IS NULL OR email = '' THEN 'Field email is missing.'
    WHEN password IS NULL OR password = '' THEN 'Field password is missing.'
    WHEN length(forename) > 256 THEN 'Invalid forename.'
    WHEN length(surname) > 256 THEN 'Invalid surname.'
    WHEN NOT (length(email) <= 256 AND regexp_full_match(email, '{_EMAIL_RE}'))
      THEN 'Invalid email.'
    WHEN length(password) < 8 OR length(password) > 256 THEN 'Invalid password.' END AS rule_error
  FROM r),
f AS (SELECT LOWER(email) AS k, MIN(seq) AS first_seq FROM c WHERE rule_error IS NULL GROUP BY 1),
j AS (
  SELECT c.*, COALESCE(rule_error, CASE
    WHEN LOWER(c.email) IN (SELECT LOWER(email) FROM accounts) OR c.seq <> f.first_seq
    THEN 'Email already exists.' END) AS error
  FROM c LEFT JOIN f ON f.k = LOWER(c.email))
SELECT seq, error IS NULL AS accepted, error,
       CASE route WHEN 'register_customer' THEN 'customer' ELSE 'courier' END AS role
FROM j
"""

ACCOUNT_ERASURE_SQL = """
WITH d AS (SELECT DISTINCT seq, email FROM auth_requests WHERE route = 'delete'),
n AS (SELECT seq, LOWER(email) AS k, ROW_NUMBER() OVER (PARTITION BY LOWER(email) ORDER BY seq) AS place FROM d),
a AS (SELECT id, LOWER(email) AS k, ROW_NUMBER() OVER (PARTITION BY LOWER(email) ORDER BY id) AS place FROM accounts)
SELECT n.seq, a.id IS NOT NULL AS ok, CASE WHEN a.id IS NULL THEN 'Unknown user.' END AS error, a.id AS account_id
FROM n LEFT JOIN a ON a.k = n.k AND a.place = n.place
"""

LOGIN_FAILURE_BURSTS_SQL = f"""
WITH l AS (SELECT DISTINCT seq, ts, email, password FROM auth_requests WHERE route = 'login'),
judged AS (
  SELECT l.*, CASE
    WHEN email IS NULL OR email = '' THEN false
    WHEN password IS NULL OR password = '' THEN false
    WHEN NOT (length(email) <= 256 AND regexp_full_match(email, '{_EMAIL_RE}')) THEN false
    ELSE EXISTS (SELECT 1 FROM accounts a WHERE LOWER(a.email) = LOWER(l.email)
                 AND a.password = l.password) END AS ok
  FROM l)
SELECT LOWER(email) AS email, date_trunc('hour', ts) AS hour, COUNT(*) AS failures,
       COUNT(DISTINCT password) AS distinct_passwords
FROM judged WHERE NOT ok AND email IS NOT NULL AND email <> ''
GROUP BY 1, 2 HAVING COUNT(*) >= 5
"""

ACCOUNT_ROLE_ANOMALIES_SQL = """
WITH known AS (
  SELECT user_id, COUNT(DISTINCT role_id) AS n FROM account_roles
  WHERE user_id IS NOT NULL AND role_id IN (1, 2, 3) GROUP BY 1)
SELECT 'null_user' AS kind, id AS row_id, user_id FROM account_roles WHERE user_id IS NULL
UNION ALL SELECT 'null_role', id, user_id FROM account_roles WHERE role_id IS NULL
UNION ALL SELECT 'unknown_role', id, user_id FROM account_roles
  WHERE role_id IS NOT NULL AND role_id NOT IN (1, 2, 3)
UNION ALL SELECT 'dangling_user', id, user_id FROM account_roles
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM accounts)
UNION ALL SELECT 'no_role', NULL, a.id FROM accounts a LEFT JOIN known k ON k.user_id = a.id
  WHERE COALESCE(k.n, 0) = 0
UNION ALL SELECT 'many_roles', NULL, a.id FROM accounts a JOIN known k ON k.user_id = a.id
  WHERE k.n >= 2
"""

_ACCESS_SQL = """
WITH roles AS (
  SELECT LOWER(a.email) AS k, list(CASE r.role_id WHEN 1 THEN 'owner' WHEN 2 THEN 'customer'
         WHEN 3 THEN 'courier' END) AS roles
  FROM accounts a JOIN account_roles r ON r.user_id = a.id WHERE r.role_id IN (1, 2, 3)
  GROUP BY 1),
policy AS (
  SELECT * FROM (VALUES ('update', 'owner'), ('product_statistics', 'owner'),
    ('category_statistics', 'owner'), ('product_statistics_no_spark', 'owner'),
    ('category_statistics_no_spark', 'owner'), ('search', 'customer'), ('order', 'customer'),
    ('status', 'customer'), ('delivered', 'customer'), ('orders_to_deliver', 'courier'),
    ('pick_up_order', 'courier')) AS t(route, role)),
log AS (SELECT DISTINCT seq, ts, email, route FROM access_log),
audited AS (
  SELECT l.seq, l.ts, l.email, l.route,
         COALESCE(list_contains(r.roles, p.role), false) AS allowed
  FROM log l LEFT JOIN roles r ON r.k = LOWER(l.email) LEFT JOIN policy p ON p.route = l.route)
"""

ACCESS_AUDIT_SQL = _ACCESS_SQL + "SELECT seq, email, route, allowed FROM audited"

DENIED_ACCESS_SUMMARY_SQL = _ACCESS_SQL + """
SELECT email, route, COUNT(*) AS denied, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM audited WHERE NOT allowed GROUP BY 1, 2
"""


def account_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each account with its sorted role names."""
    a = Accounts.load(spark, tables_dir)
    return acc.account_profiles(a.accounts, a.roles)


def account_role_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role links and accounts breaking the one-known-role shape."""
    a = Accounts.load(spark, tables_dir)
    return acc.account_role_anomalies(a.accounts, a.roles)


def login_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged login attempt classified with the service's checks."""
    a = Accounts.load(spark, tables_dir)
    return acc.login_verdicts(read_log(spark, tables_dir, "auth_requests"), a.accounts) \
        .select("seq", "accepted", "error", "account_id")


def login_failure_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(e-mail, hour) pairs with five or more failed logins."""
    a = Accounts.load(spark, tables_dir)
    verdicts = acc.login_verdicts(read_log(spark, tables_dir, "auth_requests"), a.accounts)
    return acc.login_failure_bursts(verdicts)


def registration_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged registration judged in arrival order."""
    a = Accounts.load(spark, tables_dir)
    return acc.registration_verdicts(read_log(spark, tables_dir, "auth_requests"), a.accounts) \
        .select("seq", "accepted", "error", "role")


def account_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply each logged delete request; one outcome row per request."""
    return apply_account_erasure(spark, tables_dir, fresh_work_dir(spark, "account-erasure"))


def access_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each logged shop request with whether its caller may use the route."""
    a = Accounts.load(spark, tables_dir)
    profiles = acc.account_profiles(a.accounts, a.roles)
    return acc.access_audit(read_log(spark, tables_dir, "access_log"), profiles) \
        .select("seq", "email", "route", "allowed")


def denied_access_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Denied requests per caller and route."""
    a = Accounts.load(spark, tables_dir)
    profiles = acc.account_profiles(a.accounts, a.roles)
    return acc.denied_access_summary(
        acc.access_audit(read_log(spark, tables_dir, "access_log"), profiles))


def orders_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose e-mail belongs to no stored account."""
    return acc.orders_without_account(read_table(spark, tables_dir, "shop_orders"),
                                      read_table(spark, tables_dir, "accounts"))


def apply_account_registration(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Register accepted sign-ups; writes the added and full account tables below ``out_dir``.

    A committed ``out_dir`` is reused, so a restarted run registers nobody twice.
    """
    if not sinks.is_committed(spark, out_dir):
        a = Accounts.load(spark, tables_dir)
        verdicts = acc.registration_verdicts(read_log(spark, tables_dir, "auth_requests"),
                                             a.accounts)
        added = acc.register_accounts(verdicts, a.accounts, a.roles)
        sinks.write_tables(spark, {
            "outcome": added["outcome"],
            "accounts_added": added["accounts"],
            "account_roles_added": added["account_roles"],
            "accounts": a.accounts.unionByName(added["accounts"]),
            "account_roles": a.roles.unionByName(added["account_roles"]),
        }, out_dir)
    return sinks.read_output(spark, out_dir, "outcome")


def account_registration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register all accepted sign-ups; one row per new account."""
    return apply_account_registration(spark, tables_dir,
                                      fresh_work_dir(spark, "account-registration"))


def apply_account_erasure(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply delete requests; writes the remaining account tables below ``out_dir``.

    A committed ``out_dir`` is reused, so a restarted run deletes nothing twice.
    """
    if not sinks.is_committed(spark, out_dir):
        a = Accounts.load(spark, tables_dir)
        outcomes = acc.account_erasure(read_log(spark, tables_dir, "auth_requests"), a.accounts)
        sinks.write_tables(spark, {"outcome": outcomes}, out_dir + "/stage")
        written = sinks.read_output(spark, out_dir + "/stage", "outcome")
        remaining = acc.erase_accounts(written, a.accounts, a.roles)
        sinks.write_tables(spark, {"outcome": written, **remaining}, out_dir)
    return sinks.read_output(spark, out_dir, "outcome")


def apply_account_log(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Apply all account requests in order; writes their outcome and the account tables they leave.

    The outcome is committed first and the tables are derived from it, so a
    restarted run goes on from there and applies no request twice.
    """
    if not sinks.is_committed(spark, out_dir):
        a = Accounts.load(spark, tables_dir)
        stage = f"{out_dir}/requests"
        if not sinks.is_committed(spark, stage):
            log = read_log(spark, tables_dir, "auth_requests")
            sinks.write_tables(spark, {"outcome": account_log.replay_account_log(log, a.accounts)}, stage)
        judged = sinks.read_output(spark, stage, "outcome")
        sinks.write_tables(spark, {"outcome": judged.select("seq", "route", "accepted", "error"),
                                   **account_log.accounts_after(judged, a.accounts, a.roles)}, out_dir)
    return sinks.read_output(spark, out_dir, "outcome")


def account_request_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registrations, logins and deletions in order, each seeing what the earlier ones did."""
    return apply_account_log(spark, tables_dir, fresh_work_dir(spark, "account-log"))
