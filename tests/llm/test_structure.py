"""Conversation repair against a search through all edits. All turns are made up."""

import itertools
import random
import re
import time

from refsync.llm import structure

SOUND = re.compile(r"(s?(ua)+)?")


def search(turns, inserts=4):
    """The least (cost, edits, roles) by trying every edit of every turn and every insertion."""
    best = None
    choices = []
    for initial, fault in turns:
        more = 5 if fault == "truncated" else 0
        options = [(2, "D", "")]
        if fault not in ("blank", "duplicate"):
            options += [(more, "K", initial or "-"), (1 + more, "R", "u"), (1 + more, "R", "a")]
        choices.append(options)
    gaps = [[(5 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)] for _ in range(len(turns) + 1)]
    for picked in itertools.product(*choices):
        for between in itertools.product(*gaps):
            if sum(len(b[1]) for b in between) > inserts:
                continue
            parts = [x for pair in itertools.zip_longest(between, picked, fillvalue=(0, "", "")) for x in pair]
            if SOUND.fullmatch("".join(p[2] for p in parts)):
                made = (sum(p[0] for p in parts), "".join(p[1] for p in parts))
                best = made if best is None else min(best, made)
    return best


def test_edits_are_the_cheapest_of_all():
    pick = random.Random(9)
    cases = [[(r, f)] for r in "suax" for f in ("", "blank", "truncated")]
    cases += [[(pick.choice("suuaax"), pick.choice(["", "", "", "truncated", "blank", "duplicate"])) for _ in range(n)] for n in (2, 2, 3, 3, 3) * 12]
    for turns in cases:
        assert structure.cheapest_edits(turns) == search(turns, 2), turns


def test_long_conversations_take_time_in_proportion():
    pick = random.Random(2)
    turns = [(pick.choice("uas"), pick.choice(["", "truncated"])) for _ in range(40_000)]
    began = time.process_time()
    cost, edits = structure.cheapest_edits(turns)
    assert time.process_time() - began < 20
    roles = [r for r, _ in structure.apply_edits([({"u": "user", "a": "assistant", "s": "system"}[i], "") for i, _ in turns], edits)]
    assert SOUND.fullmatch("".join(r[0] for r in roles)) and len(edits) - edits.count("I") == len(turns) and cost > 0


def test_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "assistant", "cut of"), (2, 4, "user", " \n"),
        (3, None, None, None), (3, None, "user", "So?\t"), (3, None, "assistant", "So."),
        (4, 5, "assistant", "Alone."), (5, 1, "", "No role."), (5, 1, "users", "Yes?\xa0"), (None, 1, "system", "Rules."),
    ]
    turns = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn int, role string, text string, cost string").repartition(3)
    ids = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6, None)], "conv_id long")
    got = {r[0]: (*r[1:8], [tuple(t) for t in r[8]]) for r in structure.repair_conversations(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Hello!")]),
        # Keeping the question and its answer would cost 5 for the cut-off text, and 4 for the rest.
        2: (2, 1, 1, 1, 1, 8, "DDDD", []),
        3: (0, 1, 0, 0, 1, 4, "DRR", [("user", "So."), ("assistant", "So?\t")]),
        4: (0, 0, 0, 0, 0, 2, "D", []),
        5: (0, 0, 0, 1, 1, 4, "DD", []),
        6: (0, 0, 0, 0, 0, 0, "", []),
        None: (0, 0, 0, 0, 0, 2, "D", []),
    }
    assert structure.repair_conversations(turns.limit(0)).count() == 0
