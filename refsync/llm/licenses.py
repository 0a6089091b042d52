"""Licences recognised by their sentences.

Sentences are normalised to lower-case words and looked up among known licence sentences;
the sequence of identifiers a text yields is then matched against ordered rules. Layout,
punctuation and the text around a notice do not matter, the order of its sentences does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refsync.llm.common import bind

# Normalised sentences of licence notices and texts, with their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "licensed under the apache license version 2 0": "apache-notice",
    "licensed under the apache license version 2 0 the license": "apache-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "this work is licensed under the gnu general public license version 3": "gpl3-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-notice",
    "licensed under cc by 4 0": "cc-by-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-names",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this source code form is subject to the terms of the mozilla public license v": "mpl2-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-notice",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-notice",
    "apache license version 2 0 january 2004": "apache-title",
    "apache license version 2 0 january 2004 http": "apache-title",
    "mozilla public license version 2 0": "mpl2-title",
    "gnu general public license version 2 june 1991": "GPL-2-title",
    "gnu general public license version 3 29 june 2007": "GPL-3-title",
    "gnu lesser general public license version 2 1 february 1999": "LGPL-2.1-title",
    "gnu lesser general public license version 3 29 june 2007": "LGPL-3-title",
    "gnu affero general public license version 3 19 november 2007": "AGPL-3-title",
}

# The usual header of the GNU licences; before the version stands a semicolon or a comma.
GNU = [("GPL", "general", "2"), ("GPL", "general", "3"), ("LGPL", "lesser general", "2 1"), ("LGPL", "lesser general", "3"), ("AGPL", "affero general", "3")]
for _name, _kind, _version in GNU:
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_kind} public license as published by the free software foundation"
    _later = f"either version {_version} of the license or at your option any later version"
    SENTENCES |= {_terms: f"{_name}-terms", _later: f"later-than-{_version.replace(' ', '.')}", f"{_terms} {_later}": f"{_name}-{_version.replace(' ', '.')}-notice"}

# What may stand before a notice in its sentence; the third BSD clause names any organisation.
LEAD_IN = r"^(?:(?:this|the) (?:file|work|program|software|project|package|library|code|source code|document) is |neither the name of .*(?=nor the names of its contributors ))"

# A machine-readable statement, up to the end of its line.
TAG = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]+)"

# Licence and the sentences that state it, in order.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("ISC", ["isc-grant"]),
    ("Unlicense", ["unlicense-notice"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl2-title"]),
]
for _name, _, _version in GNU:
    _number = _version.replace(" ", ".") if " " in _version else f"{_version}.0"
    _short = _version.replace(" ", ".")
    _headers = [[f"{_name}-terms", f"later-than-{_short}"], [f"{_name}-{_short}-notice"]]
    RULES += [(f"{_name}-{_number}-or-later", header) for header in _headers]
    # A whole licence text shows the header as a model for others; it is no notice there.
    RULES += [(f"{_name}-{_number}", [f"{_name}-{_short}-title", *header]) for header in ([], *_headers)]


def licence_sentences(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order. Null: none."""
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    # A sentence ends at a full stop, question or exclamation mark before white space, at a
    # colon or semicolon, or at an empty line; a single line break may fall inside it.
    by_sentence = F.split(F.lower(text), r"[.?!](?=\s|$)|[:;]|\n\s*\n", -1)
    plain = lambda s: F.trim(F.regexp_replace(s, r"[^\p{L}\p{N}]+", " "))
    named = lambda s: F.coalesce(F.try_element_at(known, s), F.try_element_at(known, F.regexp_replace(s, LEAD_IN, "")))
    whole = lambda s: bind(plain(s), named)
    # A notice on a line of its own counts even where the line before it has no end mark.
    by_line = lambda s: F.array_compact(F.transform(F.split(s, r"\n", -1), whole))
    found = F.flatten(F.transform(by_sentence, lambda s: bind(whole(s), lambda i: F.when(i.isNotNull(), F.array(i)).otherwise(by_line(s)))))
    return F.when(text.rlike("(?i)licen[sc]e|permission|redistribution|public domain"), found).otherwise(F.array().cast("array<string>"))


def match_rules(ids: Column) -> Column:
    """Licences whose sentences follow one another in ``ids``, each once, in rule order. The
    sentences of a longer rule do not count again for a rule that is part of it."""
    line = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    hits = []
    for name, rule in RULES:
        rest = line
        for _, longer in RULES:
            if len(longer) > len(rule) and any(longer[i:i + len(rule)] == rule for i in range(len(longer))):
                rest = F.replace(rest, F.lit(f" {' '.join(longer)} "), F.lit("  "))
        hits.append(F.when(rest.contains(f" {' '.join(rule)} "), F.lit(name)))
    return F.array_distinct(F.filter(F.array(*hits), lambda x: x.isNotNull()))


def tagged_licenses(text: Column) -> Column:
    """Identifiers stated by licence tags, as written; exceptions after WITH are left out."""
    first = lambda part: F.regexp_extract(part, r"^[( \t]*([A-Za-z0-9](?:[A-Za-z0-9.+-]*[A-Za-z0-9+])?)", 1)
    stated = F.transform(F.regexp_extract_all(text, F.lit(TAG), F.lit(1)), lambda e: F.transform(F.split(e, r"[ \t](?:AND|OR)[ \t]", -1), first))
    return F.filter(F.flatten(stated), lambda x: x != "")


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its key, the licence ``sentences`` found and the ``licenses`` that
    they and licence tags state, each once. Null, empty and unlicensed texts get empty lists; repeated rows are each returned;
    other columns are ignored."""
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key), licence_sentences(whole).alias("sentences"), tagged_licenses(whole).alias("_tagged"))
    return rows.withColumn("licenses", F.array_distinct(F.concat(match_rules(F.col("sentences")), "_tagged"))).drop("_tagged")
