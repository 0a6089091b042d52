"""Account records of three stores: web-container logins, database roles and application
accounts. Edits are tables of requests; applying them, comparing snapshots and deriving
grant plans or API requests are joins and aggregations keyed by the account name.

Per-account results are taken with ``max_by`` over the event order, which Spark computes as
a partial aggregate before the shuffle, so an account with many edits costs one small row
per task rather than a long list in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.functions import organisations as O
from refsync.functions.roles import (
    DB_ROLE_PREFIX,
    DB_ROLES,
    LOGIN_ROLES,
    format_roles,
    order_roles,
    parse_roles,
    unknown_roles,
)
from refsync.functions.text import is_digest, non_empty, sha256_hex
from refsync.operators.sequence import prior_value

# Edit outcomes.
ADD, EDIT, DELETE, IGNORED = "add", "edit", "delete", "ignored"

# The order edits are applied in.
EDIT_ORDER = ["requested_at", "edit_id"]


# ----------------------------------------------------------------------------------------
# Login accounts
# ----------------------------------------------------------------------------------------
def login_roles(text: Column) -> Column:
    """Known login roles of comma-separated text, in the fixed order; '-' and '_' match."""
    return parse_roles(text, LOGIN_ROLES, dash_equals_underscore=True)


def parse_login_roles(login_users: DataFrame) -> DataFrame:
    """``username, roles, unknown`` per row; null role text gives nulls."""
    roles = F.col("roles")
    return login_users.select(
        "username",
        login_roles(roles).alias("roles"),
        F.when(roles.isNotNull(), unknown_roles(roles, LOGIN_ROLES, dash_equals_underscore=True)).alias("unknown"),
    )


def merge_repeated_logins(login_users: DataFrame) -> DataFrame:
    """Names on more than one row: ``username, row_count, roles`` (union in the fixed order).

    A role set is a subset of eight roles, so the per-name set of distinct role arrays is
    bounded (at most 256) however many rows a name has.
    """
    parsed = login_users.select("username", login_roles(F.col("roles")).alias("_roles"))
    return (
        parsed.groupBy("username")
        .agg(F.count(F.lit(1)).alias("row_count"), F.collect_set("_roles").alias("_sets"))
        .where(F.col("row_count") > 1)
        .select("username", "row_count", order_roles(F.flatten("_sets"), LOGIN_ROLES).alias("roles"))
    )


def login_accounts(login_users: DataFrame) -> DataFrame:
    """One account per name: the union of its rows' roles and the greatest non-null password."""
    parsed = login_users.select("username", "password", login_roles(F.col("roles")).alias("_roles"))
    return parsed.groupBy("username").agg(
        F.max("password").alias("password"),
        order_roles(F.flatten(F.collect_set(F.coalesce("_roles", F.array().cast("array<string>")))), LOGIN_ROLES).alias(
            "roles"
        ),
    )


def password_digests(login_users: DataFrame) -> DataFrame:
    """Rows whose stored password is not a SHA-256 hex digest, with the digest to store."""
    pw = F.col("password")
    return login_users.where(pw.isNotNull() & ~is_digest(pw)).select(
        "username", sha256_hex(pw).alias("digest")
    )


# ----------------------------------------------------------------------------------------
# Database roles
# ----------------------------------------------------------------------------------------
def db_role_sets(users: DataFrame, members: DataFrame, roles: DataFrame, prefix: str = DB_ROLE_PREFIX) -> DataFrame:
    """One row per user holding an application role: ``user_name, password, roles``.

    Roles named with the prefix are kept, users named with it (service accounts) are not.
    The role table is small and fixed, so the planner broadcasts it; grants are
    de-duplicated map-side before the shuffle to the users.
    """
    kept_roles = roles.where(F.col("rolname").startswith(prefix)).select("oid", "rolname")
    grants = members.join(kept_roles, members["roleid"] == kept_roles["oid"]).select("member", "rolname").distinct()
    kept_users = users.where(~F.col("usename").startswith(prefix))
    joined = grants.join(kept_users, grants["member"] == kept_users["usesysid"])
    return joined.groupBy("usesysid", "usename", "passwd").agg(F.array_sort(F.collect_set("rolname")).alias("roles")).select(
        F.col("usename").alias("user_name"), F.col("passwd").alias("password"), "roles"
    )


def db_role_text(role_sets: DataFrame, known: Sequence[str] = DB_ROLES) -> DataFrame:
    known_arr = F.array(*[F.lit(r) for r in known])
    return role_sets.select(
        "user_name",
        format_roles(F.col("roles"), known).alias("roles_text"),
        F.array_sort(F.array_except(F.col("roles"), known_arr)).alias("unknown"),
    )


def orphan_memberships(users: DataFrame, members: DataFrame, roles: DataFrame) -> DataFrame:
    pairs = members.select("member", "roleid").distinct()
    u = users.select(F.col("usesysid").alias("_u"), F.lit(True).alias("_has_user")).distinct()
    r = roles.select(F.col("oid").alias("_r"), F.lit(True).alias("_has_role")).distinct()
    joined = pairs.join(u, pairs["member"] == u["_u"], "left").join(r, pairs["roleid"] == r["_r"], "left")
    missing = (
        F.when(F.col("_has_user").isNull() & F.col("_has_role").isNull(), F.lit("both"))
        .when(F.col("_has_user").isNull(), F.lit("user"))
        .when(F.col("_has_role").isNull(), F.lit("role"))
    )
    return joined.select("member", "roleid", missing.alias("missing")).where(F.col("missing").isNotNull())


def db_roles_of_text(text: Column, known: Sequence[str] = DB_ROLES) -> Column:
    """Pieces of comma-separated text that are known database roles, distinct and sorted."""
    known_arr = F.array(*[F.lit(r) for r in known])
    return F.array_sort(F.array_distinct(F.filter(F.split(text, ",", -1), lambda p: F.array_contains(known_arr, p))))


# ----------------------------------------------------------------------------------------
# Application accounts
# ----------------------------------------------------------------------------------------
APP_FIELDS = ["version", "user_id", "user_name", "email", "requires_progress", "organisation", "role"]


def app_snapshot(responses: DataFrame) -> DataFrame:
    """The latest response per href; an href whose latest response is empty is skipped."""
    latest = responses.groupBy("href").agg(
        F.max_by(F.struct("fetched_at", "properties"), "fetched_at").alias("_r")
    )
    p = F.col("_r.properties")
    return latest.where(p.isNotNull()).select(
        "href",
        F.col("_r.fetched_at").alias("fetched_at"),
        p["version"].alias("version"),
        p["userId"].alias("user_id"),
        p["userName"].alias("user_name"),
        p["email"].alias("email"),
        p["requiresProgress"].alias("requires_progress"),
        p["organisation"].alias("organisation"),
        p["role"].alias("role"),
    )


def canonical_organisations(responses: DataFrame) -> DataFrame:
    orgs = responses.select(F.col("properties.organisation").alias("organisation")).where(
        F.col("organisation").isNotNull()
    ).distinct()
    return orgs.select(
        "organisation",
        O.org_key(F.col("organisation")).alias("org_key"),
        O.display_name(F.col("organisation")).alias("display_name"),
        O.mail_domain(F.col("organisation")).alias("domain"),
    )


def classify_app_rows(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows with their quarantine reason, or null when they normalise cleanly."""
    org, role = F.col("organisation"), F.col("role")
    reason = F.when(org.isNotNull() & O.display_name(org).isNull(), F.lit("unknown organisation")).when(
        role.isNotNull() & ~role.isin(*O.APP_ROLES), F.lit("unknown role")
    )
    return snapshot.withColumn("reason", reason)


def normalize_app_accounts(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean accounts with defaults, canonical organisation and fallback email; and the
    quarantined rows with their reason."""
    rows = classify_app_rows(snapshot)
    good = rows.where(F.col("reason").isNull())
    org = F.coalesce(O.display_name(F.col("organisation")), F.lit(O.DEFAULT_ORGANISATION))
    clean = good.select(
        F.coalesce(F.col("user_id"), F.lit(0).cast("long")).alias("user_id"),
        F.coalesce(F.col("version"), F.lit(0)).alias("version"),
        "user_name",
        O.default_email(F.col("email"), F.col("user_name"), O.display_to_domain(org)).alias("email"),
        F.coalesce(F.col("requires_progress"), F.lit(False)).alias("requires_progress"),
        org.alias("organisation"),
        F.coalesce(F.col("role"), F.lit(O.DEFAULT_ROLE)).alias("role"),
    )
    return clean, rows.where(F.col("reason").isNotNull())


def email_domain_mismatches(snapshot: DataFrame) -> DataFrame:
    email = F.col("email")
    one_at = non_empty(email) & (F.size(F.split(email, "@", -1)) == 2)
    expected = O.mail_domain(F.col("organisation"))
    candidates = snapshot.where(F.col("organisation").isNotNull() & expected.isNotNull() & one_at)
    domain = F.lower(F.split(email, "@", -1)[1])
    return candidates.where(domain != expected).select("user_id", "user_name", "email", expected.alias("expected_domain"))


def find_by_email(probes: DataFrame, accounts: DataFrame) -> DataFrame:
    """For each probe email (null is a probe too), how many accounts carry it; null matches
    null. Accounts are counted per email first, so the join sees one row per address."""
    per_email = accounts.groupBy(F.col("email").alias("_email")).agg(F.count(F.lit(1)).alias("_n"))
    joined = probes.join(per_email, probes["probe_email"].eqNullSafe(per_email["_email"]), "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select("probe_email", n.alias("matches"), (n > 0).alias("found"))


def app_changes(before: DataFrame, after: DataFrame, key: str = "user_id",
                tracked: Sequence[str] = ("user_name", "email", "organisation", "role")) -> DataFrame:
    """Accounts added, removed or changed between two snapshots, matched on ``key``."""
    b = before.where(F.col(key).isNotNull()).select(key, *tracked).alias("b")
    a = after.where(F.col(key).isNotNull()).select(key, *tracked).alias("a")
    joined = b.withColumn("_in", F.lit(True)).alias("b").join(
        a.withColumn("_in", F.lit(True)).alias("a"), F.col(f"b.{key}") == F.col(f"a.{key}"), "full_outer"
    )
    same = F.lit(True)
    for c in tracked:
        same = same & F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
    change = (
        F.when(F.col("b._in").isNull(), F.lit("added"))
        .when(F.col("a._in").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return joined.select(F.coalesce(F.col(f"a.{key}"), F.col(f"b.{key}")).alias(key), change.alias("change")).where(
        F.col("change").isNotNull()
    )


# ----------------------------------------------------------------------------------------
# Edits
# ----------------------------------------------------------------------------------------
def classify_edits(edits: DataFrame, accounts: DataFrame) -> DataFrame:
    """The outcome of each edit against the accounts its store holds at that moment.

    ``edits``: ``edit_id, requested_at, store, action, user_name, password, roles, role``
    (other columns are carried through). ``accounts``: the starting ``store, user_name``.
    A valid save sets "exists", a delete clears it, anything else leaves it; so the state
    before an edit is the latest earlier setting for its name, or the starting state. The
    starting accounts enter as settings ordered before every edit, so one ordered scan per
    name (``prior_value``) decides every outcome.
    """
    name = F.col("user_name")
    required = F.when(F.col("store") == "app", F.col("role").isNotNull()).otherwise(F.col("roles").isNotNull())
    valid_save = (F.col("action") == "save") & non_empty(name) & required
    needs_password = (F.col("store") == "login") & F.col("password").isNull()
    effect = F.when(valid_save & ~needs_password, F.lit(True)).when(F.col("action") == "delete", F.lit(False))
    events = edits.select(
        "*", F.lit(1).alias("_phase"), valid_save.alias("_valid_save"), needs_password.alias("_no_pw"),
        effect.alias("_effect"),
    )
    starts = accounts.select("store", "user_name").where(F.col("user_name").isNotNull()).distinct()
    start_events = starts.select(
        *[
            (F.col(c) if c in ("store", "user_name") else F.lit(None).cast(events.schema[c].dataType)).alias(c)
            for c in events.columns
            if c not in ("_phase", "_effect")
        ],
        F.lit(0).alias("_phase"),
        F.lit(True).alias("_effect"),
    ).select(*events.columns)
    scanned = prior_value(
        events.unionByName(start_events), ["store", "user_name"], ["_phase", *EDIT_ORDER], "_effect", "_exists"
    ).where(F.col("_phase") == 1)
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    outcome = (
        F.when(F.col("_valid_save") & exists, F.lit(EDIT))
        .when(F.col("_valid_save") & ~F.col("_no_pw"), F.lit(ADD))
        .when((F.col("action") == "delete") & exists, F.lit(DELETE))
        .otherwise(F.lit(IGNORED))
    )
    reason = (
        F.when(outcome != IGNORED, F.lit(None).cast("string"))
        .when(~F.col("action").isin("save", "delete"), F.lit("unknown action"))
        .when(F.col("action") == "delete", F.lit("no such account"))
        .when(~non_empty(name), F.lit("missing user name"))
        .when(~required, F.lit("missing required field"))
        .otherwise(F.lit("new account without password"))
    )
    return scanned.withColumn("outcome", outcome).withColumn("reason", reason).drop(
        "_phase", "_valid_save", "_no_pw", "_effect", "_exists"
    )


def starting_accounts(login_users: DataFrame, db_users: DataFrame, app_snapshot_rows: DataFrame) -> DataFrame:
    return (
        login_users.select(F.lit("login").alias("store"), F.col("username").alias("user_name"))
        .unionByName(db_users.select(F.lit("db").alias("store"), F.col("usename").alias("user_name")))
        .unionByName(app_snapshot_rows.select(F.lit("app").alias("store"), "user_name"))
    )


def edit_order(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + c) for c in EDIT_ORDER])


def final_edit_state(classified: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Per name, the last applied (non-ignored) edit: ``user_name, last_outcome, last.<fields>``
    plus ``any_delete``. One partial aggregate per name."""
    applied = classified.where(F.col("outcome") != IGNORED)
    return applied.groupBy("user_name").agg(
        F.max_by(F.struct(F.col("outcome"), *[F.col(c) for c in fields]), edit_order()).alias("last"),
        F.max(F.col("outcome") == DELETE).alias("any_delete"),
    )


def latest_edit_per_account(edits: DataFrame) -> DataFrame:
    cols = edits.columns
    named = edits.where(non_empty(F.col("user_name")))
    kept = named.groupBy("store", "user_name").agg(F.max_by(F.struct(*cols), edit_order()).alias("_e"))
    return kept.select(*[F.col(f"_e.{c}").alias(c) for c in cols])


def apply_login_edits(start: DataFrame, classified: DataFrame) -> DataFrame:
    """Login accounts after the edits: ``username, password, roles`` (text, fixed order)."""
    state = final_edit_state(classified, ["roles", "password"])
    # The latest password given by an applied save. When the account still exists it was
    # either never deleted, or re-added after its last delete by a save carrying a password,
    # so the latest password is never one from before a delete.
    passwords = (
        classified.where(F.col("outcome").isin(ADD, EDIT) & F.col("password").isNotNull())
        .groupBy("user_name")
        .agg(F.max_by("password", edit_order()).alias("_new_pw"))
    )
    s = start.select(F.col("username").alias("user_name"), F.col("password").alias("_old_pw"),
                     F.col("roles").alias("_old_roles"), F.lit(True).alias("_started"))
    joined = s.join(state, "user_name", "full_outer").join(passwords, "user_name", "left")
    last = F.col("last.outcome")
    exists = F.when(last.isNull(), F.col("_started").isNotNull()).otherwise(last.isin(ADD, EDIT))
    roles = F.when(last.isin(ADD, EDIT), login_roles(F.col("last.roles"))).otherwise(F.col("_old_roles"))
    password = F.when(F.col("_new_pw").isNotNull(), sha256_hex(F.col("_new_pw"))).otherwise(F.col("_old_pw"))
    return joined.where(exists).select(
        F.col("user_name").alias("username"),
        password.alias("password"),
        format_roles(F.coalesce(roles, F.array().cast("array<string>")), LOGIN_ROLES).alias("roles"),
    )


def apply_db_edits(users: DataFrame, role_sets: DataFrame, classified: DataFrame,
                   prefix: str = DB_ROLE_PREFIX) -> DataFrame:
    """Role sets after the edits: saves replace a user's set, deletes remove the user."""
    start = users.select(F.col("usename").alias("user_name")).join(
        role_sets.select("user_name", F.col("roles").alias("_old")), "user_name", "left"
    ).select("user_name", F.coalesce("_old", F.array().cast("array<string>")).alias("_old"), F.lit(True).alias("_started"))
    state = final_edit_state(classified, ["roles"])
    joined = start.join(state, "user_name", "full_outer")
    last = F.col("last.outcome")
    exists = F.when(last.isNull(), F.col("_started").isNotNull()).otherwise(last.isin(ADD, EDIT))
    roles = F.when(last.isin(ADD, EDIT), db_roles_of_text(F.col("last.roles"))).otherwise(F.col("_old"))
    out = joined.where(exists & ~F.col("user_name").startswith(prefix)).select("user_name", roles.alias("roles"))
    return out.where(F.size("roles") > 0)


def grant_plan(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revoke every old role and grant every new one for users whose sets differ."""
    b = before.select("user_name", F.col("roles").alias("_b")).where(F.size("_b") > 0)
    a = after.select("user_name", F.col("roles").alias("_a")).where(F.size("_a") > 0)
    joined = b.join(a, "user_name", "full_outer").where(
        ~F.coalesce(F.array_sort("_b"), F.array()).eqNullSafe(F.coalesce(F.array_sort("_a"), F.array()))
        | F.col("_b").isNull() | F.col("_a").isNull()
    )
    revokes = joined.select("user_name", F.explode(F.coalesce("_b", F.array().cast("array<string>"))).alias("role")).select(
        "user_name", "role", F.lit("revoke").alias("action"), F.lit(1).alias("step")
    )
    grants = joined.select("user_name", F.explode(F.coalesce("_a", F.array().cast("array<string>"))).alias("role")).select(
        "user_name", "role", F.lit("grant").alias("action"), F.lit(2).alias("step")
    )
    return revokes.unionByName(grants)


def net_grants(before: DataFrame, after: DataFrame) -> DataFrame:
    """Only the roles a user gains or loses."""
    empty = F.array().cast("array<string>")
    joined = before.select("user_name", F.col("roles").alias("_b")).join(
        after.select("user_name", F.col("roles").alias("_a")), "user_name", "full_outer"
    )
    b, a = F.coalesce("_b", empty), F.coalesce("_a", empty)
    grants = joined.select("user_name", F.explode(F.array_except(a, b)).alias("role"), F.lit("grant").alias("action"))
    revokes = joined.select("user_name", F.explode(F.array_except(b, a)).alias("role"), F.lit("revoke").alias("action"))
    return grants.unionByName(revokes)


def apply_app_edits(before: DataFrame, classified: DataFrame) -> DataFrame:
    """Application accounts after the edits, with ``_new`` marking accounts created by them."""
    org_display = O.display_name(F.col("organisation"))
    events = classified.where(F.col("outcome") != IGNORED)
    state = final_edit_state(classified, ["email", "role"])
    # The organisation an edit sets: an add sets one (defaulted), an edit only a known one.
    org_events = events.where((F.col("outcome") == ADD) | ((F.col("outcome") == EDIT) & org_display.isNotNull()))
    orgs = org_events.groupBy("user_name").agg(
        F.max_by(F.coalesce(org_display, F.lit(O.DEFAULT_ORGANISATION)), edit_order()).alias("_org")
    )
    b = before.select(*[F.col(c).alias(f"_b_{c}") if c != "user_name" else F.col(c) for c in APP_FIELDS],
                      F.lit(True).alias("_before"))
    joined = b.join(state, "user_name", "full_outer").join(orgs, "user_name", "left")
    last = F.col("last.outcome")
    exists = F.when(last.isNull(), F.col("_before").isNotNull()).otherwise(last.isin(ADD, EDIT))
    new = F.coalesce(F.col("any_delete"), F.lit(False)) | F.col("_before").isNull()
    edited = last.isin(ADD, EDIT)
    return joined.where(exists).select(
        F.when(new, F.lit(None).cast("long")).otherwise(F.col("_b_user_id")).alias("user_id"),
        F.when(new, F.lit(0)).otherwise(F.col("_b_version")).alias("version"),
        "user_name",
        F.when(edited, F.col("last.email")).otherwise(F.col("_b_email")).alias("email"),
        F.when(new, F.lit(False)).otherwise(F.col("_b_requires_progress")).alias("requires_progress"),
        F.coalesce(F.col("_org"), F.col("_b_organisation")).alias("organisation"),
        F.when(edited, F.col("last.role")).otherwise(F.col("_b_role")).alias("role"),
    )


def app_payloads(before: DataFrame, after: DataFrame) -> DataFrame:
    """API requests: POST for new names, DELETE for gone names, PUT for changed ones."""
    b = before.select(*[F.col(c).alias(f"_b_{c}") for c in APP_FIELDS], F.lit(True).alias("_b"))
    a = after.select(*APP_FIELDS, F.lit(True).alias("_a"))
    # Null names match each other: an account without a name is not new.
    joined = b.join(a, F.col("_b_user_name").eqNullSafe(F.col("user_name")), "full_outer")
    joined = joined.withColumn("user_name", F.coalesce("user_name", "_b_user_name"))
    differ = ~(
        F.col("email").eqNullSafe(F.col("_b_email"))
        & F.col("organisation").eqNullSafe(F.col("_b_organisation"))
        & F.col("role").eqNullSafe(F.col("_b_role"))
    )
    method = (
        F.when(F.col("_b").isNull(), F.lit("POST"))
        .when(F.col("_a").isNull(), F.lit("DELETE"))
        .when(differ, F.lit("PUT"))
    )
    # An account that was deleted and added again is still the one the API knows, so changes and
    # deletions name it by the id and version it was fetched with.
    return joined.select(
        method.alias("method"),
        "user_name",
        F.when(method != "POST", F.col("_b_user_id")).alias("user_id"),
        F.when(method == "POST", F.col("version")).otherwise(F.col("_b_version")).alias("version"),
        *[F.when(method != "DELETE", F.col(c)).alias(c) for c in ("email", "requires_progress", "organisation", "role")],
    ).where(F.col("method").isNotNull())


# Members of each request's body, in order, and the columns they come from.
_VALUES = {"userName": "user_name", "email": "email", "requiresProgress": "requires_progress", "organisation": "organisation", "role": "role"}
_KNOWN = {"version": "version", "userId": "user_id"}
REQUEST_BODIES = {"POST": _VALUES, "DELETE": _KNOWN, "PUT": _KNOWN | _VALUES}


def api_requests(payloads: DataFrame) -> DataFrame:
    """Account changes as ``step, method, path, body, user_name``: the path is relative to the API's
    account address, the body one JSON object, and ``step`` the order of sending."""
    method, body, step = F.col("method"), F.lit(None).cast("string"), F.lit(None).cast("int")
    for number, (name, members) in enumerate(REQUEST_BODIES.items(), start=1):
        text = F.to_json(F.struct(*[F.col(c).alias(member) for member, c in members.items()]), {"ignoreNullFields": "false"})
        body, step = F.when(method == name, text).otherwise(body), F.when(method == name, number).otherwise(step)
    path = F.when(method == "POST", "").otherwise(F.concat(F.lit("/"), F.col("user_id").cast("string")))
    return payloads.select(step.alias("step"), "method", path.alias("path"), body.alias("body"), "user_name")


# ----------------------------------------------------------------------------------------
# Cross-store views
# ----------------------------------------------------------------------------------------
def identity_audit(login_users: DataFrame, db_users: DataFrame, app_rows: DataFrame,
                   prefix: str = DB_ROLE_PREFIX) -> DataFrame:
    """Per distinct user name, which stores hold it. One tagged union, aggregated per name."""
    names = (
        login_users.select(F.col("username").alias("user_name"), F.lit(1).alias("_s"))
        .unionByName(db_users.where(~F.col("usename").startswith(prefix)).select(F.col("usename").alias("user_name"),
                                                                               F.lit(2).alias("_s")))
        .unionByName(app_rows.select("user_name", F.lit(3).alias("_s")))
        .where(non_empty(F.col("user_name")))
    )
    flags = names.groupBy("user_name").agg(
        F.bool_or(F.col("_s") == 1).alias("in_login"),
        F.bool_or(F.col("_s") == 2).alias("in_db"),
        F.bool_or(F.col("_s") == 3).alias("in_app"),
    )
    return flags.withColumn(
        "stores", F.col("in_login").cast("int") + F.col("in_db").cast("int") + F.col("in_app").cast("int")
    )


def most_edited(edits: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` names with the most edits (ties by name); a top-k report."""
    counted = edits.where(non_empty(F.col("user_name"))).groupBy("user_name").agg(
        F.count(F.lit(1)).alias("edits"), F.countDistinct("store").alias("stores")
    )
    top = counted.orderBy(F.desc("edits"), F.asc("user_name")).limit(k)
    # ``top`` has at most k rows, so numbering them in one window is bounded.
    from pyspark.sql import Window

    rank = F.row_number().over(Window.orderBy(F.desc("edits"), F.asc("user_name")))
    return top.select(rank.alias("edit_rank"), "user_name", "edits", "stores")


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def edit_volume_by_month(edits: DataFrame) -> DataFrame:
    month = F.trunc(utc_date(F.col("requested_at")), "month")
    return edits.groupBy(month.alias("edit_month"), "store", "action").agg(
        F.count(F.lit(1)).alias("edits"), F.countDistinct("user_name").alias("accounts")
    )
