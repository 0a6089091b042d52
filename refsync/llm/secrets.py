"""Secrets in texts, told apart from examples by how widely they are copied.

Strings of known shape (assignments to a password-like name, access key ids, long
hexadecimal runs) are always reported. Long mixed strings of no known shape are reported
only when the whole corpus holds them for few owners: what many owners have is an example
from some manual, what one owner has looks like a live credential.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import bind, cut_text, free_name, running, saved

# kind, pattern, group that holds the secret, least length of that group.
KNOWN = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
# A run of 32 or more token characters with a digit, a capital and a small letter.
OPAQUE = ("opaque", r"[A-Za-z0-9+/_-]{32,}", 0, 32)
KINDS = [*KNOWN, OPAQUE]
SPAN = "array<struct<start:bigint,place:int,kind:string,end:bigint,value:bigint>>"
MASK = "[secret]"


def _matches(text: Column, place: int) -> Column:
    kind, pattern, group, least = KINDS[place]
    every = lambda g: F.regexp_extract_all(text, F.lit(pattern), F.lit(g))

    def located(m: Column) -> Column:
        # Where each match ends: the gaps between matches and the matches themselves, added up.
        lengths = F.zip_with(m["gaps"], m["found"], lambda gap, found: F.length(gap) + F.length(found))
        ends = running(F.slice(lengths, 1, F.size(m["found"])), lambda a, b: a + b)
        return bind(ends, lambda e: F.transform(m["found"], lambda found, i: F.struct(
            (F.get(e, i + 1) - F.length(found)).cast("long").alias("start"), F.lit(place).alias("place"), F.lit(kind).alias("kind"),
            F.get(e, i + 1).cast("long").alias("end"), F.get(m["values"], i).alias("value"),
        )))

    spans = bind(F.struct(F.split(text, pattern, -1).alias("gaps"), every(0).alias("found"), every(group).alias("values")), located)
    spans = F.filter(spans, lambda s: F.length(s["value"]) >= least)
    if kind == "opaque":
        spans = F.filter(spans, lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[a-z]") & s["value"].rlike("[A-Z]"))
    spans = F.transform(spans, lambda s: F.struct(s["start"], s["place"], s["kind"], s["end"], F.xxhash64(s["value"]).alias("value")))
    return F.when(text.rlike(pattern), spans.cast(SPAN)).otherwise(F.array().cast(SPAN))


def candidate_spans(text: Column) -> Column:
    """All candidates of a text by start, then kind: code points, end exclusive. Null: none."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_matches(text, i) for i in range(len(KINDS))]))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, key: Column, text: Column, copied_from: int = 3) -> DataFrame:
    """Per row of ``docs``: ``key``, ``base`` (spans of known shape), ``spans`` (those and the
    owner-specific ones), ``n_live`` and ``n_copied``.

    A candidate counts as copied when at least ``copied_from`` owners have it; each span
    carries the numbers of owners and repositories. Null owners or repositories count as
    one. Null and empty texts have no spans; repeated rows are each returned; an empty table
    gives an empty result.
    """
    name = lambda c: F.coalesce(c.cast("string"), F.lit(""))
    rows = docs.select(key.alias("key"), name(owner).alias("owner"), name(repository).alias("repository"), candidate_spans(text).alias("found"))
    rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = rows.select("row", "owner", "repository", F.explode("found").alias("span"))
    spread = (
        each.groupBy(F.col("span.value").alias("value"), "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value", "owner").agg(F.count("one").alias("n")).groupBy("value").agg(F.count("n").alias("owners"), F.sum("n").alias("repositories"))
    )
    judged = each.select("row", "span", F.col("span.value").alias("value")).join(saved(spread, "secret-owners"), "value").select(
        "row", F.struct("span.start", "span.place", "span.kind", "span.end", "owners", "repositories").alias("span")
    )
    spans = judged.groupBy("row").agg(F.sort_array(F.collect_list("span")).alias("spans"))
    none = F.filter(F.array(F.struct(*[F.lit(0).cast(t).alias(n) for n, t in (("start", "long"), ("place", "int"), ("kind", "string"), ("end", "long"), ("owners", "long"), ("repositories", "long"))])), lambda s: F.lit(False))
    copied = lambda s: s["owners"] >= copied_from
    known = lambda s: s["place"] < len(KNOWN)
    found = rows.select("row", "key").join(spans, "row", "left").withColumn("spans", F.coalesce("spans", none))
    return found.select(
        "key", F.filter("spans", known).alias("base"), F.filter("spans", lambda s: known(s) | ~copied(s)).alias("spans"),
        F.size(F.filter("spans", lambda s: ~copied(s))).cast("long").alias("n_live"), F.size(F.filter("spans", copied)).cast("long").alias("n_copied"),
    )


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def mask_secrets(docs: DataFrame, owner: Column, repository: Column, text: str = "text") -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by a mask; other texts, nulls
    included, and all other columns stay as they are."""
    row, spans = free_name(docs, "_row"), free_name(docs, "_spans")
    rows = saved(docs.withColumn(row, F.monotonically_increasing_id()), "secret-rows")
    found = find_secrets(rows, owner, repository, F.col(row), F.col(text)).where(F.size("spans") > 0)
    found = saved(found.select(F.col("key").alias(row), F.col("spans").alias(spans)), "secret-spans")

    def between(ends: Column) -> Column:
        # What lies between the spans; spans that overlap are one.
        gaps = F.transform(F.col(spans), lambda s, i: F.struct(F.get(ends, i).alias("start"), s["start"].alias("end")))
        rest = F.struct(F.element_at(ends, -1).alias("start"), F.length(text).cast("long").alias("end"))
        return F.concat(F.filter(gaps, lambda g: g["end"] >= g["start"]), F.array(rest))

    ends = running(F.transform(F.col(spans), lambda s: s["end"]), F.greatest)
    masked = F.array_join(cut_text(F.col(text), bind(ends, between)), MASK)
    joined = rows.join(found, row, "left")
    return joined.withColumn(text, F.when(F.col(spans).isNull(), F.col(text)).otherwise(masked)).select(*[F.col(f"`{c}`") for c in docs.columns])
