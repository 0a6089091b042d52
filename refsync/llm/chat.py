"""Chat transcripts as training text, with a mask of what the model should learn.

A block holds the adjacent turns of one role::

    ### role: first text</part>second text</turn>

Texts cannot imitate these marks: a backslash is put before every backslash, before a ``#``
that follows a ``#``, and before a ``/`` that follows a ``<``, so neither ``##`` nor ``</``
occurs inside a formatted text. Dropping those backslashes gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import bind, cut_text, running

OPEN, NEXT, CLOSE = "### ", "</part>", "</turn>\n"
LEARNED = "assistant"
_MARKS = r"\\|(?<=#)#|(?<=<)/"


def escape(text: Column, more: str = "") -> Column:
    return F.regexp_replace(text, _MARKS + more, r"\\$0")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _format(turns: Column) -> Column:
    """Pieces of the output: the mark before each turn, and its escaped text."""
    def piece(turn: Column, i: Column) -> Column:
        before = F.get(turns, i - 1)["role"]
        # A blank after a colon would end the role too early.
        head = F.concat(F.lit(OPEN), escape(turn["role"], r"|(?<=:)\x20"), F.lit(": "))
        mark = F.when(i == 0, head).when(before == turn["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(CLOSE), head))
        return F.struct(mark.alias("mark"), escape(turn["text"]).alias("text"), (turn["role"] == LEARNED).alias("learned"))

    return F.transform(turns, piece)


def _loss_spans(pieces: Column) -> Column:
    ends = running(F.transform(pieces, lambda p: (F.length(p["mark"]) + F.length(p["text"])).cast("long")), lambda a, b: a + b)
    spans = bind(ends, lambda e: F.transform(pieces, lambda p, i: F.struct(
        (F.get(e, i + 1) - F.length(p["text"])).alias("start"), F.get(e, i + 1).alias("end"), p["learned"].alias("learned"))))
    learned = F.filter(spans, lambda s: s["learned"])
    return F.transform(learned, lambda s: F.struct(s["start"], s["end"]))


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Per conversation: ``formatted`` text and ``loss_spans`` (code points, end exclusive) of
    the assistant's texts.

    Turns are ordered by number (nulls first), then role, then text; repeated rows stay. Null
    roles and texts count as empty. Rows with a null conversation form one conversation.
    Other columns are ignored; an empty table gives an empty result.
    """
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(row)).alias("_turns"))
    built = bind(bind(F.col("_turns"), _format), lambda p: F.struct(
        F.concat(F.array_join(F.transform(p, lambda x: F.concat(x["mark"], x["text"])), ""), F.lit(CLOSE)).alias("formatted"), _loss_spans(p).alias("loss_spans")))
    return grouped.select(conversation, built.alias("_built")).select(conversation, "_built.formatted", "_built.loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    blocks = F.split(F.regexp_replace(formatted, "</turn>\n$", ""), CLOSE, -1)

    def turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, F.length(block)), ": ", 1)
        body = F.substring(block, F.length(role) + F.lit(len(OPEN) + 3), F.length(block))
        return F.transform(F.split(body, NEXT, -1), lambda t: F.struct(unescape(role).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the mask, unescaped, in order."""
    return F.array_join(F.transform(cut_text(formatted, spans), unescape), "")
