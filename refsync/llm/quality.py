"""Document quality from rules that vote, combined by weak supervision.

Each rule looks at one property of a text and votes good, bad, or abstains. How far each
rule can be trusted is estimated from the corpus itself by expectation maximisation over the
counts of vote patterns; a document is kept when its posterior probability of being good is
at least one half. No labels are needed. The vote patterns are at most three to the power of
the number of rules, whatever the size of the corpus.

One frequent trait must not define what is bad. Where many documents of a source and language
have one and the same complaint and no other (tables, code, scripts without spaces), it is
their style and does not count. And how often one rule complains alone says nothing about
documents that only another rule complains of.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import WORD, bind, free_name, saved

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

# Property of a text, its greatest value for a good vote, its least value for a bad vote.
# Values between the two abstain.
RULES = {
    "symbols": (0.03, 0.10),
    "capitals": (0.12, 0.30),
    "exclamations": (0.03, 0.10),
    "repeated_words": (0.10, 0.30),
    "repeated_lines": (0.10, 0.30),
    "word_length": (12.0, 16.0),
    "shortness": (0.02, 0.05),
}

# What is believed of a rule before any document is seen, and the weight of that belief as a
# multiple of the corpus. Good documents seldom break a rule; each rule sees only some kinds
# of bad documents. Without it, the estimate would settle on the most frequent kind alone.
PRIOR_HIT, HIT_WEIGHT = 0.999, 4.0
PRIOR_CATCH, CATCH_WEIGHT = 0.2, 0.1

# A lone complaint is style from this share of a source's documents in a language on. Small
# groups lean on what is usual for the language, with the weight of so many documents.
STYLE_SHARE, STYLE_WEIGHT = 0.2, 50


def _repeated_words(words: Column) -> Column:
    """Words inside windows of eight words that occur at least twice in the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    def repeats(ranked: Column) -> Column:
        same = lambda e, i: F.coalesce(F.get(ranked, i - 1)["h"] == e["h"], F.lit(False)) | F.coalesce(F.get(ranked, i + 1)["h"] == e["h"], F.lit(False))
        return bind(F.sort_array(F.transform(F.filter(ranked, same), lambda e: e["i"])), covered)

    def count(hashes: Column) -> Column:
        ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(bind(ranked, repeats))

    return F.when(F.size(words) <= WINDOW, F.lit(0).cast("long")).otherwise(bind(windows(words), count))


def text_properties(text: Column) -> Column:
    """A struct of counts over the whole text; a null text has no words and no lines."""
    text = F.coalesce(text, F.lit(""))
    kept = lambda pattern: F.length(F.regexp_replace(text, pattern, "")).cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted_lines = bind(lines, lambda a: F.struct(F.size(a).cast("long").alias("n"), (F.size(a) - F.size(F.array_distinct(a))).cast("long").alias("dup")))

    def build(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).alias("n_repeat_words"),
        )

    return F.struct(
        bind(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), build).alias("words"),
        counted_lines.alias("lines"),
        kept(r"[^#*$%&|<>]+").alias("n_symbols"),
        kept(r"[^A-Z]+").alias("n_capitals"),
        kept(r"[^!]+").alias("n_exclamations"),
    )


def base_failed(p: Column) -> Column:
    """Too few words, or too large a share of them in repeated windows."""
    n, repeated = p["words"]["n_words"], p["words"]["n_repeat_words"]
    return (n < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n)


def votes(p: Column) -> dict[str, Column]:
    """One vote per rule: 1 good, 0 bad, null abstains."""
    words = F.greatest(p["words"]["n_words"], F.lit(1)).cast("double")
    values = {
        "symbols": p["n_symbols"] / words,
        "capitals": p["n_capitals"] / F.greatest(p["words"]["word_chars"], F.lit(1)),
        "exclamations": p["n_exclamations"] / words,
        "repeated_words": p["words"]["n_repeat_words"] / words,
        "repeated_lines": p["lines"]["dup"] / F.greatest(p["lines"]["n"], F.lit(1)),
        "word_length": p["words"]["word_chars"] / words,
        "shortness": 1 / words,
    }
    return {
        name: F.when(values[name] <= good, F.lit(1)).when(values[name] >= bad, F.lit(0)).cast("int")
        for name, (good, bad) in RULES.items()
    }


@dataclass
class LabelModel:
    """Share of good documents and, per rule, how often it votes good on good documents and
    bad on bad ones (abstentions aside)."""

    good: float = 0.9
    hits: dict[str, float] = field(default_factory=lambda: dict.fromkeys(RULES, PRIOR_HIT))
    catches: dict[str, float] = field(default_factory=lambda: dict.fromkeys(RULES, PRIOR_CATCH))

    def posterior(self, vote: dict[str, Column]) -> Column:
        """Probability that a document with these votes is good."""
        log = lambda a, b: F.log(F.lit(a / b))
        terms = [
            F.when(v == 1, log(self.hits[k], 1 - self.catches[k])).when(v == 0, log(1 - self.hits[k], self.catches[k])).otherwise(0.0)
            for k, v in vote.items()
        ]
        return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, log(self.good, 1 - self.good))))


def fit_label_model(patterns: np.ndarray, counts: np.ndarray, rounds: int = 25, tolerance: float = 1e-3) -> LabelModel:
    """Expectation maximisation over vote patterns (a row each, a column per rule, NaN for
    abstentions) and their counts.

    A rule is never trusted against its own direction: its good vote does not count against
    a document. Without any documents the starting values are returned.
    """
    total = counts.sum()
    good, hits, catches = 0.9, np.full(len(RULES), PRIOR_HIT), np.full(len(RULES), PRIOR_CATCH)
    share = lambda part, whole, prior, weight: (part + weight * total * prior) / (whole + weight * total)
    for _ in range(rounds if total else 0):
        terms = np.where(patterns == 1, np.log(hits / (1 - catches)), np.where(patterns == 0, np.log((1 - hits) / catches), 0.0))
        fine = counts / (1 + np.exp(-terms.sum(axis=1) - np.log(good / (1 - good))))
        bad, voted = counts - fine, ~np.isnan(patterns)
        new_hits = share(fine @ (patterns == 1), fine @ voted, PRIOR_HIT, HIT_WEIGHT)
        new_catches = np.maximum(share(bad @ (patterns == 0), bad @ voted, PRIOR_CATCH, CATCH_WEIGHT), 1 - new_hits)
        new_good = (fine.sum() + 1) / (total + 2)
        moved = max(abs(new_good - good), (abs(new_hits - hits) + abs(new_catches - catches)).max())
        good, hits, catches = new_good, new_hits, new_catches
        if moved < tolerance:
            break
    return LabelModel(float(good), dict(zip(RULES, hits.tolist())), dict(zip(RULES, catches.tolist())))


def _lone_complaint(vote: Column) -> Column:
    """The rule that votes bad when no other does, else null."""
    bad = F.array_compact(F.array(*[F.when(vote[k] == 0, F.lit(k)) for k in RULES]))
    return F.when(F.size(bad) == 1, F.get(bad, F.lit(0)))


def _styles(counts: DataFrame) -> DataFrame:
    """``(_source, _lang, _styles)``: the lone complaints that are usual in a source and language.

    ``counts`` has ``n`` documents per ``_source``, ``_lang`` and ``lone`` complaint. For a
    whole language every source counts about alike, so one large source sets no standard.
    """
    groups = saved(counts.groupBy("_source", "_lang").agg(F.sum("n").alias("size"), *[F.sum(F.when(F.col("lone") == k, F.col("n")).otherwise(0)).alias(k) for k in RULES]), "lone-complaints")
    evened = lambda c: F.sum(F.col(c) / (F.col("size") + STYLE_WEIGHT))
    every = groups.agg(*[(evened(k) / evened("size")).alias(k) for k in RULES]).first()
    usual = groups.groupBy(F.col("_lang").alias("_of")).agg(*[((evened(k) + F.lit(every[k] or 0.0)) / (evened("size") + 1)).alias(f"usual_{k}") for k in RULES])
    common = [F.when(F.col(k) + STYLE_WEIGHT * F.col(f"usual_{k}") >= STYLE_SHARE * (F.col("size") + STYLE_WEIGHT), F.lit(k)) for k in RULES]
    found = groups.join(usual, F.col("_lang").eqNullSafe(F.col("_of"))).select("_source", "_lang", F.array_compact(F.array(*common)).alias("_styles"))
    return saved(found.where(F.size("_styles") > 0), "styles")


def _origin(docs: DataFrame) -> list[Column]:
    """Source and language of a row, null where ``docs`` has no such column."""
    return [F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in ("source", "lang")]


def _verdict(text: Column) -> Column:
    """A struct of the votes on a text and ``failed``, with its properties computed once."""
    return bind(text_properties(text), lambda p: F.struct(*[v.alias(k) for k, v in votes(p).items()], base_failed(p).alias("failed")))


def _fitted(judged: DataFrame) -> tuple[DataFrame, Callable[[Column, Column], Column]]:
    """The usual lone complaints by source and language, and the probability of being good as
    a function of a row's votes and of the complaints usual where it comes from.

    ``judged`` has ``_source``, ``_lang`` and ``votes`` with ``failed``; failed rows are left out.
    """
    counts = judged.groupBy("_source", "_lang", "votes").agg(F.count(F.lit(1)).alias("n"))
    counts = saved(counts, "vote-patterns").where(~F.col("votes.failed")).withColumn("lone", _lone_complaint(F.col("votes")))
    styles = _styles(counts)

    def counted(vote: Column, style: Column) -> Column:
        excused = F.coalesce(F.array_contains(style, _lone_complaint(vote)), F.lit(False))
        return F.struct(*[F.when(~excused | (vote[k] == 1), vote[k]).alias(k) for k in RULES])

    patterns = _with_styles(counts, styles, [F.col("_source"), F.col("_lang")], "style").select("n", counted(F.col("votes"), F.col("style")).alias("v"))
    found = patterns.groupBy("v").agg(F.sum("n").alias("n")).collect()  # at most 3 ** len(RULES)
    table = np.array([[np.nan if r["v"][k] is None else r["v"][k] for k in RULES] for r in found], float).reshape(-1, len(RULES))
    n = np.array([r["n"] for r in found], float)
    alone = (table == 0) & ((table == 0).sum(axis=1) == 1)[:, None]
    others = ~alone.any(axis=1)
    general = fit_label_model(table[others], n[others])
    models = {k: fit_label_model(table[others | alone[:, i]], n[others | alone[:, i]]) for i, k in enumerate(RULES) if alone[:, i].any()}

    def posterior(vote: Column) -> Column:
        out, by_rule = general.posterior({k: vote[k] for k in RULES}), _lone_complaint(vote)
        for k, model in models.items():
            out = F.when(by_rule == k, model.posterior({r: vote[r] for r in RULES})).otherwise(out)
        return out

    return styles, lambda vote, style: bind(counted(vote, style), posterior)


def _with_styles(rows: DataFrame, styles: DataFrame, origin: list[Column], name: str) -> DataFrame:
    """``rows`` with the complaints usual for their source and language as column ``name``."""
    source, lang = free_name(rows, "_of_source"), free_name(rows, "_of_lang")
    same = origin[0].eqNullSafe(F.col(source)) & origin[1].eqNullSafe(F.col(lang))
    return rows.join(styles.toDF(source, lang, name), same, "left").drop(source, lang)


def score_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, counts, ``base_failed``, ``quality`` (posterior) and ``kept``.

    Null or empty texts have no words and fail. Repeated rows are scored alike and all
    returned; of the other columns only ``source`` and ``lang`` are used, where present; an
    empty table gives an empty result.
    """
    p = F.col("p")
    source, lang = _origin(docs)
    rows = docs.select(F.col(key), source.alias("_source"), lang.alias("_lang"), text_properties(F.col(text)).alias("p"))
    rows = saved(
        rows.select(
            key, p["words"]["n_words"].alias("n_words"), p["words"]["word_chars"].alias("word_chars"), p["n_symbols"].alias("n_symbols"),
            p["lines"]["dup"].alias("n_dup_lines"), p["words"]["n_repeat_words"].alias("n_repeat_words"), base_failed(p).alias("base_failed"),
            F.struct(*[v.alias(k) for k, v in votes(p).items()], base_failed(p).alias("failed")).alias("votes"), "_source", "_lang",
        ),
        "quality",
    )
    styles, posterior = _fitted(rows)
    rows = _with_styles(rows, styles, [F.col("_source"), F.col("_lang")], "_style").withColumn("quality", posterior(F.col("votes"), F.col("_style")))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)).drop("votes", "_source", "_lang", "_style")


def keep_good_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base limits and whose posterior is at least one half.

    The rules are fitted on all of ``docs`` first; all columns are returned unchanged.
    """
    source, lang = _origin(docs)
    styles, posterior = _fitted(docs.select(source.alias("_source"), lang.alias("_lang"), _verdict(F.col(text)).alias("votes")))
    style = free_name(docs, "_style")
    good = bind(_verdict(F.col(text)), lambda v: ~v["failed"] & (posterior(v, F.col(style)) >= 0.5))
    return _with_styles(docs, styles, [source, lang], style).where(good).select(*docs.columns)
