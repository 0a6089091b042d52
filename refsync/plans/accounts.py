"""Account jobs over a data folder: each takes ``(spark, root)`` where ``root`` holds the
landed account tables, and returns its result as a DataFrame. Jobs that publish write into a
fresh folder under the shared folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from refsync.operators import accounts as A
from refsync.operators.diff import ADDED, DELETED, UPDATED, diff_tables
from refsync.operators.ordering import number_rows
from refsync.session import new_work_root
from refsync.sinks import files
from refsync.sinks.store import TableStore
from refsync.sources.files import live_responses, read_account_index, read_account_responses
from refsync.sources.tables import Tables

# The second sweep of the account API began on this day (UTC); rows fetched before it form
# the earlier snapshot.
SECOND_SWEEP = dt.datetime(2026, 11, 3, tzinfo=dt.timezone.utc)


def _edits(t: Tables, store: str) -> DataFrame:
    return t.account_edits.where(F.col("store") == store)


# ----------------------------------------------------------------------------------------
# Login accounts
# ----------------------------------------------------------------------------------------
def parse_login_roles(spark: SparkSession, root: str) -> DataFrame:
    """Known roles (fixed order) and unknown pieces of each login account's role text."""
    return A.parse_login_roles(Tables(spark, root).login_users)


def account_listing(spark: SparkSession, root: str) -> DataFrame:
    """Login accounts as display text, numbered in name order (then roles, nulls first)."""
    parsed = A.parse_login_roles(Tables(spark, root).login_users)
    rows = parsed.select("username", F.array_join("roles", ", ").alias("roles_text"))
    numbered = number_rows(rows, [F.col("username").asc(), F.col("roles_text").asc_nulls_first()], "list_position")
    return numbered.select("list_position", "username", "roles_text")


def merge_role_sets(spark: SparkSession, root: str) -> DataFrame:
    """One merged role set per login name that is listed more than once."""
    return A.merge_repeated_logins(Tables(spark, root).login_users)


def password_digests(spark: SparkSession, root: str) -> DataFrame:
    """Login rows whose password is stored in plain text, with the digest to store instead."""
    return A.password_digests(Tables(spark, root).login_users)


def starting_accounts(t: Tables) -> DataFrame:
    return A.starting_accounts(t.login_users, t.db_users, A.app_snapshot(t.app_accounts))


def classify_account_edits(spark: SparkSession, root: str) -> DataFrame:
    """The outcome of every requested edit: add, edit, delete or ignored."""
    t = Tables(spark, root)
    classified = A.classify_edits(t.account_edits, starting_accounts(t))
    return classified.select("edit_id", "store", "user_name", "outcome")


def login_update(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Login accounts after the login edits, and the classified edits."""
    start = A.login_accounts(t.login_users)
    classified = A.classify_edits(_edits(t, "login"), start.select(F.lit("login").alias("store"),
                                                                   F.col("username").alias("user_name")))
    return A.apply_login_edits(start, classified), classified


def login_account_update(spark: SparkSession, root: str, user_file: str | None = None) -> DataFrame:
    """Apply login edits, write the accounts as a user file and the ignored edits with their
    reason; return the accounts."""
    t = Tables(spark, root)
    accounts, classified = login_update(t)
    work = new_work_root(spark, "login-update")
    store = TableStore(spark, work)
    written = store.write("login_accounts", accounts, "login edits applied")
    store.write(
        "ignored_login_edits",
        classified.where(F.col("outcome") == A.IGNORED).select("edit_id", "requested_at", "user_name", "action", "reason"),
        "ignored login edits",
    )
    target = user_file or f"{work}/tomcat-users.xml"
    files.write_login_xml(spark, written, target, keep_from=target if files.path_exists(spark, target) else None)
    return written


# ----------------------------------------------------------------------------------------
# Database roles
# ----------------------------------------------------------------------------------------
def db_role_sets(spark: SparkSession, root: str) -> DataFrame:
    """One role set per database user holding application roles (service users left out)."""
    t = Tables(spark, root)
    return A.db_role_sets(t.db_users, t.db_members, t.db_roles)


def db_role_text(spark: SparkSession, root: str) -> DataFrame:
    """Each database user's known roles as text in the fixed order, and the roles not known."""
    return A.db_role_text(db_role_sets(spark, root))


def orphan_memberships(spark: SparkSession, root: str) -> DataFrame:
    """Role grants whose member or role no longer exists."""
    t = Tables(spark, root)
    return A.orphan_memberships(t.db_users, t.db_members, t.db_roles)


def db_after_edits(t: Tables, sets: DataFrame | None = None) -> DataFrame:
    """Role sets after the database edits; ``sets`` are the present ones, if they are at hand."""
    sets = A.db_role_sets(t.db_users, t.db_members, t.db_roles) if sets is None else sets
    starts = t.db_users.select(F.lit("db").alias("store"), F.col("usename").alias("user_name"))
    classified = A.classify_edits(_edits(t, "db"), starts)
    return A.apply_db_edits(t.db_users, sets, classified)


def upsert_db_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Role sets after the database edits, written as the memberships table."""
    t = Tables(spark, root)
    store = TableStore(spark, new_work_root(spark, "db-upsert"))
    return store.write("db_memberships", db_after_edits(t), "database edits applied")


def db_grant_plan(spark: SparkSession, root: str) -> DataFrame:
    """Revoke and grant statements that move memberships to their requested state, also
    written as statement text, revokes before grants per user."""
    t = Tables(spark, root)
    store = TableStore(spark, new_work_root(spark, "grant-plan"))
    before = store.write("role_sets", A.db_role_sets(t.db_users, t.db_members, t.db_roles), "present role sets")
    plan = A.grant_plan(before, db_after_edits(t, before))
    written = store.write("grant_plan", plan, "grant plan")
    files.write_grant_statements(written, f"{store.root}/grant_statements")
    return written


def db_grant_net_changes(spark: SparkSession, root: str) -> DataFrame:
    """Only the roles each database user gains or loses through the edits."""
    t = Tables(spark, root)
    before = A.db_role_sets(t.db_users, t.db_members, t.db_roles)
    return A.net_grants(before, db_after_edits(t))


# ----------------------------------------------------------------------------------------
# Application accounts
# ----------------------------------------------------------------------------------------
def app_account_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The latest response per account URL, skipping links whose latest response was empty."""
    return A.app_snapshot(Tables(spark, root).app_accounts)


def canonical_organisations(spark: SparkSession, root: str) -> DataFrame:
    """Each written organisation name with its key, canonical display name and mail domain."""
    return A.canonical_organisations(Tables(spark, root).app_accounts)


def normalize_app_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Clean application accounts; rows with an unknown organisation or role are written
    to a quarantine table with their reason."""
    clean, quarantined = A.normalize_app_accounts(A.app_snapshot(Tables(spark, root).app_accounts))
    store = TableStore(spark, new_work_root(spark, "app-normalize"))
    store.write("app_accounts_quarantine", quarantined, "unknown organisation or role")
    return clean


def email_domain_check(spark: SparkSession, root: str) -> DataFrame:
    """Application accounts whose email domain differs from their organisation's mail domain."""
    return A.email_domain_mismatches(A.app_snapshot(Tables(spark, root).app_accounts))


def find_accounts_by_email(spark: SparkSession, root: str) -> DataFrame:
    """For each email named in application edits, how many fetched accounts carry it (null matches null)."""
    t = Tables(spark, root)
    probes = _edits(t, "app").select(F.col("email").alias("probe_email")).distinct()
    return A.find_by_email(probes, A.app_snapshot(t.app_accounts))


def app_account_changes(spark: SparkSession, root: str, split: dt.datetime = SECOND_SWEEP) -> DataFrame:
    """Accounts added, removed or changed between the first sweep and all sweeps."""
    responses = Tables(spark, root).app_accounts
    cut = F.timestamp_seconds(F.lit(int(split.timestamp())))
    before = A.app_snapshot(responses.where(F.col("fetched_at") < cut))
    return A.app_changes(before, A.app_snapshot(responses))


def _app_payloads(t: Tables, store: TableStore) -> DataFrame:
    """The account changes that the application edits ask for, written to ``store``."""
    before = store.write("app_accounts_before", A.normalize_app_accounts(A.app_snapshot(t.app_accounts))[0], "fetched accounts")
    classified = A.classify_edits(_edits(t, "app"), before.select(F.lit("app").alias("store"), "user_name"))
    return store.write("app_payloads", A.app_payloads(before, A.apply_app_edits(before, classified)), "account changes")


def app_account_payloads(spark: SparkSession, root: str) -> DataFrame:
    """API requests from the fetched to the edited accounts, also written as JSON lines in
    the order creates, deletes, updates."""
    store = TableStore(spark, new_work_root(spark, "app-payloads"))
    written = _app_payloads(Tables(spark, root), store)
    rank = F.when(F.col("method") == "POST", 1).when(F.col("method") == "DELETE", 2).otherwise(3)
    # An update sets every field, so a cleared one must be in its body.
    files.write_json_lines(written, f"{store.root}/requests", [rank, F.col("user_name")], with_nulls=F.col("method") == "PUT")
    return written


def app_account_requests(spark: SparkSession, root: str) -> DataFrame:
    """The account changes as requests that the account API accepts, also written as JSON lines of
    method, path and body in the order of sending."""
    store = TableStore(spark, new_work_root(spark, "app-requests"))
    requests = store.write("requests", A.api_requests(_app_payloads(Tables(spark, root), store)), "account API requests")
    files.write_json_lines(requests, f"{store.root}/to_send", [F.col("step"), F.col("user_name")], fields=["method", "path", "body"])
    return requests


def indexed_accounts(spark: SparkSession, index_folder: str, response_folder: str) -> tuple[DataFrame, DataFrame]:
    """The accounts that the API's index lists, each with its own response, exactly as answered, and
    the listed links that answer nothing. Responses that the index does not list are ignored."""
    listed = read_account_index(spark, index_folder)
    live = live_responses(listed, read_account_responses(spark, response_folder)).dropDuplicates(["href"])
    names = {"version": "version", "userId": "user_id", "userName": "user_name", "email": "email", "requiresProgress": "requires_progress", "organisation": "organisation", "role": "role"}
    accounts = live.select("href", *[F.col(f"properties.{member}").alias(c) for member, c in names.items()])
    store = TableStore(spark, new_work_root(spark, "account-index"))
    return accounts, store.write("dead_links", listed.join(live, "href", "left_anti"), "listed accounts without a response")


# ----------------------------------------------------------------------------------------
# Across stores
# ----------------------------------------------------------------------------------------
def identity_audit(spark: SparkSession, root: str) -> DataFrame:
    """For every user name in any store, which of the three stores hold it."""
    t = Tables(spark, root)
    return A.identity_audit(t.login_users, t.db_users, A.app_snapshot(t.app_accounts))


def account_edit_run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all requested edits to the three account stores, write what each of them is to be sent,
    and report every account that was added ('a'), changed ('u') or removed ('d')."""
    start = A.login_accounts(Tables(spark, root).login_users).select("username", "password", "roles")
    after = login_account_update(spark, root).withColumn("roles", A.login_roles(F.col("roles")))
    login = diff_tables(start, after, ["username"]).select(F.lit("login").alias("store"), F.col("username").alias("user_name"), "change")

    def changed(store: str, rows: DataFrame, added, removed) -> DataFrame:
        # Several statements or requests for one name are one change of the account.
        sides = rows.groupBy("user_name").agg(F.bool_and(added).alias("_a"), F.bool_and(removed).alias("_d"))
        return sides.select(F.lit(store).alias("store"), "user_name", F.when(F.col("_a"), ADDED).when(F.col("_d"), DELETED).otherwise(UPDATED).alias("change"))

    db = changed("db", db_grant_plan(spark, root), F.col("action") == "grant", F.col("action") == "revoke")
    app = changed("app", app_account_payloads(spark, root), F.col("method") == "POST", F.col("method") == "DELETE")
    return login.unionByName(db).unionByName(app)


def latest_edit_per_account(spark: SparkSession, root: str) -> DataFrame:
    """The most recently requested edit per store and account name."""
    return A.latest_edit_per_account(Tables(spark, root).account_edits)


def most_edited_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The ten account names with the most requested edits (a top-k report)."""
    return A.most_edited(Tables(spark, root).account_edits, 10)


def edit_volume_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Requested edits per UTC calendar month, store and action, with distinct accounts."""
    return A.edit_volume_by_month(Tables(spark, root).account_edits)
