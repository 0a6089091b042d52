"""Account operators on small hand-built tables. Names, passwords and edits below are made
up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from refsync.operators import accounts as A

EDITS = ("edit_id long, requested_at timestamp, store string, action string, user_name string, password string, "
         "roles string, email string, organisation string, role string")


def t(minute):
    return dt.datetime(2026, 1, 1, 0, minute)


def test_parse_login_roles(spark):
    df = spark.createDataFrame(
        [("a", "ADDR,manager_gui,manager-gui, manager-gui,bogus,,ADDR"), ("b", None), ("c", "")],
        "username string, roles string",
    )
    got = {r["username"]: (r["roles"], r["unknown"]) for r in A.parse_login_roles(df).collect()}
    assert got["a"] == (["ADDR", "manager-gui"], [" manager-gui", "bogus"])
    assert got["b"] == (None, None)
    assert got["c"] == ([], [])


def test_classify_follows_request_order(spark):
    starts = spark.createDataFrame([("db", "old")], "store string, user_name string")
    edits = spark.createDataFrame(
        [
            (1, t(1), "db", "save", "new", None, "addr_reader", None, None, None),
            (2, t(2), "db", "save", "new", None, "addr_admin", None, None, None),
            (3, t(3), "db", "delete", "new", None, None, None, None, None),
            (4, t(4), "db", "delete", "new", None, None, None, None, None),
            # a late edit: requested before edit 1, received last
            (9, t(0), "db", "save", "new", None, None, None, None, None),
            (5, t(5), "db", "delete", "old", None, None, None, None, None),
            (6, t(6), "db", "reset", "old", None, None, None, None, None),
            (7, t(7), "login", "save", "x", None, "ADDR", None, None, None),
            (8, t(7), "login", "save", "x", "pw", "ADDR", None, None, None),
            (10, t(8), "db", "save", "", None, "addr_user", None, None, None),
        ],
        EDITS,
    )
    got = {r["edit_id"]: r["outcome"] for r in A.classify_edits(edits, starts).collect()}
    assert got == {1: "add", 2: "edit", 3: "delete", 4: "ignored", 9: "ignored", 5: "delete", 6: "ignored",
                   7: "ignored", 8: "add", 10: "ignored"}


def test_db_edit_sequence_replaces_roles_and_grant_plan_replays(spark):
    users = spark.createDataFrame([(1, "testuser1", None), (2, "testuser2", None), (3, "addr_svc", None)],
                                  "usesysid long, usename string, passwd string")
    sets = spark.createDataFrame([("testuser1", None, ["addr_reader"]), ("testuser2", None, ["addr_admin"])],
                                 "user_name string, password string, roles array<string>")
    edits = spark.createDataFrame(
        [
            (1, t(1), "db", "save", "testuser5", None, "addr_reader", None, None, None),
            (2, t(2), "db", "save", "testuser5", None, "addr_admin", None, None, None),
            (3, t(3), "db", "save", "testuser5", None, "addr_admin,addr_user,addr_reader,addr_dba", None, None, None),
            (4, t(4), "db", "save", "testuser6", None, "addr_reader,addr_user", None, None, None),
            (5, t(5), "db", "delete", "testuser6", None, None, None, None, None),
            (6, t(6), "db", "delete", "testuser2", None, None, None, None, None),
        ],
        EDITS,
    )
    starts = users.select(F.lit("db").alias("store"), F.col("usename").alias("user_name"))
    after = A.apply_db_edits(users, sets, A.classify_edits(edits, starts))
    got = {r["user_name"]: r["roles"] for r in after.collect()}
    assert got == {"testuser1": ["addr_reader"], "testuser5": ["addr_admin", "addr_reader", "addr_user"]}
    plan = A.grant_plan(sets.select("user_name", "roles"), after).collect()
    state = {r["user_name"]: set(r["roles"]) for r in sets.collect()}
    for step in sorted(plan, key=lambda r: r["step"]):
        roles = state.setdefault(step["user_name"], set())
        (roles.discard if step["action"] == "revoke" else roles.add)(step["role"])
    assert {k: v for k, v in state.items() if v} == {k: set(v) for k, v in got.items()}


def test_login_update_hashes_new_passwords(spark):
    start = spark.createDataFrame([("alice", "stored", ["ADDR"])], "username string, password string, roles array<string>")
    edits = spark.createDataFrame(
        [
            (1, t(1), "login", "save", "alice", None, "BDYS,admin_gui", None, None, None),
            (2, t(2), "login", "save", "bob", "secret", "ADDR", None, None, None),
            (3, t(3), "login", "delete", "bob", None, None, None, None, None),
            (4, t(4), "login", "save", "bob", "again", "BDYS", None, None, None),
        ],
        EDITS,
    )
    starts = start.select(F.lit("login").alias("store"), F.col("username").alias("user_name"))
    out = {r["username"]: (r["password"], r["roles"]) for r in A.apply_login_edits(start, A.classify_edits(edits, starts)).collect()}
    import hashlib

    assert out["alice"] == ("stored", "BDYS,admin-gui")
    assert out["bob"] == (hashlib.sha256(b"again").hexdigest(), "BDYS")


def test_organisations_and_default_email(spark):
    snap = spark.createDataFrame(
        [
            (1, 1, "ann", None, None, "land-records", None),
            (2, 2, "", "", None, None, "Reviewer"),
            (3, 3, "cat", "cat@x.example", True, "Fire_Crew", "Publisher"),
            (4, 4, "dan", None, None, "Nowhere", None),
            (5, 5, "eve", None, None, None, "Boss"),
        ],
        "version int, user_id long, user_name string, email string, requires_progress boolean, organisation string, role string",
    )
    clean, quarantined = A.normalize_app_accounts(snap)
    got = {r["user_id"]: (r["email"], r["organisation"], r["role"]) for r in clean.collect()}
    assert got == {
        1: ("ann+CONS@landrecords.example", "Land Records", "Follower"),
        2: ("", "Land Records", "Reviewer"),
        3: ("cat@x.example", "Fire Crew", "Publisher"),
    }
    assert {r["user_id"]: r["reason"] for r in quarantined.collect()} == {4: "unknown organisation", 5: "unknown role"}


def _replay(starts, edits):
    """Edits decided one at a time in request order, as a plain Python loop."""
    exists = {(s, n) for s, n in starts}
    out = {}
    for e in sorted(edits, key=lambda e: (e[1], e[0])):
        edit_id, _, store, action, name, password, roles, role = e
        key = (store, name)
        required = role is not None if store == "app" else roles is not None
        if action == "save" and name and required:
            if key in exists:
                out[edit_id] = "edit"
            elif store == "login" and password is None:
                out[edit_id] = "ignored"
            else:
                exists.add(key)
                out[edit_id] = "add"
        elif action == "delete" and key in exists:
            exists.discard(key)
            out[edit_id] = "delete"
        else:
            out[edit_id] = "ignored"
    return out


def test_classify_matches_a_sequential_replay(spark):
    import random

    rng = random.Random(11)
    names = ["admin"] * 6 + ["a", "b", "c", "", None]
    stores = ["login", "db", "app"]
    starts = [(s, n) for s in stores for n in ("admin", "a") if rng.random() < 0.6]
    edits = []
    for i in range(1500):
        store = rng.choice(stores)
        edits.append((
            i, t(0) + dt.timedelta(minutes=rng.randrange(400)), store, rng.choice(["save", "save", "delete", "reset"]),
            rng.choice(names), rng.choice([None, "pw"]), rng.choice([None, "ADDR", "addr_user"]),
            rng.choice([None, "Reviewer"]),
        ))
    rows = [(e[0], e[1], e[2], e[3], e[4], e[5], e[6], None, None, e[7]) for e in edits]
    df = spark.createDataFrame(rows, EDITS).repartition(8)
    got = {r["edit_id"]: r["outcome"] for r in
           A.classify_edits(df, spark.createDataFrame(starts, "store string, user_name string")).collect()}
    assert got == _replay(starts, edits)
