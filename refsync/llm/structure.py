"""Repair of conversations whose turns are out of order, doubled, cut off or missing.

A sound conversation has an optional system turn, then pairs of a user and an assistant turn.
As a grammar in Chomsky normal form it has one symbol for every two states of the reader of
such conversations: the symbol ``(p, q)`` stands for turns that take it from ``p`` to ``q``, and
``(p, q)`` becomes ``(p, r) (r, q)``. A cell of the parse holds, for a span of turns and each
symbol, the cheapest edits, and of equally cheap ones the first in alphabetical order. Inserted
turns are worked into every cell from the start. Since a reader is in some state between any two
turns, one split of a span finds the same optimum as trying all of them; spans of 1, 2, 4, ...
turns are therefore put together in turn, and the work grows with the conversation's length, not
with its cube.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
CUT_OFF = 5  # what a truncated turn costs more unless it is deleted
BLANKS = " \t\n\v\f\r"
# The reader begins in state 0; it may end there, without turns, or after an answer.
AFTER_SYSTEM, AFTER_USER, AFTER_ANSWER = 1, 2, 3
STEPS = {(0, "s"): AFTER_SYSTEM, (0, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER, (AFTER_USER, "a"): AFTER_ANSWER, (AFTER_ANSWER, "u"): AFTER_USER}
ROLES = {"u": "user", "a": "assistant"}

Cell = dict[tuple[int, int], tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two adjacent spans: the least (cost, edits) for each symbol."""
    out: Cell = {}
    for (p, r), (cost, edits) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                made = (cost + more, edits + rest)
                if (p, q) not in out or made < out[p, q]:
                    out[p, q] = made
    return out


def _insertions() -> Cell:
    """The cell of a span without turns: what insertions alone can do."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    single = cell | {(p, q): (COSTS[INSERT], INSERT) for (p, role), q in STEPS.items() if role in ROLES}
    for _ in range(3):
        cell = join_spans(cell, single)
    return cell


NOTHING = _insertions()


def _turn_cell(initial: str, fault: str) -> Cell:
    """The cell of one turn, with insertions before and after it."""
    cell: Cell = {(p, p): (COSTS[DELETE], DELETE) for p in range(4)}
    if fault not in ("blank", "duplicate"):
        more = CUT_OFF if fault == "truncated" else 0
        for (p, role), q in STEPS.items():
            if role in ROLES:
                cell[p, q] = (COSTS[REROLE] + more, REROLE)
            if role == initial:
                cell[p, q] = (COSTS[KEEP] + more, KEEP)
    return join_spans(join_spans(NOTHING, cell), NOTHING)


_CELLS = {(initial, fault): _turn_cell(initial, fault) for initial in ("s", "u", "a", "") for fault in ("", "blank", "duplicate", "truncated")}


def cheapest_edits(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """Cost and edits that make turns (role initial, fault) a sound conversation."""
    spans = [_CELLS[initial if initial in ("s", "u", "a") else "", fault] for initial, fault in turns]
    while len(spans) > 1:
        joined = [join_spans(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = joined + spans[len(joined) * 2:]
    return min(spans[0][0, q] for q in (0, AFTER_ANSWER)) if spans else (0, "")


def find_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn (role, text): blank, duplicate, truncated, or none."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(BLANKS)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "truncated" if end not in ".!?" else "")
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[tuple[str, str]]:
    """The repaired turns (role, text)."""
    rest, state, out = iter(turns), 0, []
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(rest)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if state == AFTER_USER else "u"]
        state = STEPS[state, role[0]]
        out.append((role, text))
    return out


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per conversation: counts of missing turn numbers (``gaps``), ``blank``, ``duplicate`` and
    ``truncated`` turns and of ``illegal`` neighbours, the ``cost`` of the cheapest repair, its
    edits (``audit``: K keep, R change role, D delete, I insert) and the ``repaired`` turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are
    taken by number (nulls first), then role, then text. Null roles and texts count as one space;
    repeated rows are duplicates of the first. ``conversations`` may name, by ``conv_id``, all
    conversations to report: those without turns have zeros and no edits. Rows with a null
    ``conv_id`` are one conversation. An empty table gives an empty result.
    """
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    row = F.struct(F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").alias("_id")).distinct()
        grouped = ids.join(grouped, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
            F.col("_id").alias("conv_id"), F.coalesce("turns", F.array().cast(grouped.schema["turns"].dataType)).alias("turns"))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    repaired = T.ArrayType(T.StructType([T.StructField("role", T.StringType()), T.StructField("text", T.StringType())]))
    schema = T.StructType([grouped.schema["conv_id"], *(T.StructField(c, T.LongType()) for c in counts), T.StructField("audit", T.StringType()), T.StructField("repaired", repaired)])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            rows = []
            for found in batch.column(1).to_pylist():
                numbers = {t["turn"] for t in found} - {None}
                told = [(t["role"], t["text"]) for t in found]
                faults, initials = find_faults(told), [role[:1] for role, _ in told]
                cost, edits = cheapest_edits(list(zip(initials, faults)))
                illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
                gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
                fixed = [{"role": role, "text": text} for role, text in apply_edits(told, edits)]
                rows.append((gaps, *(faults.count(f) for f in counts[1:4]), illegal, cost, edits, fixed))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), [*[pa.int64()] * 6, pa.string(), kind])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], schema.names)

    return grouped.mapInArrow(repair, schema)
