"""License notices found by ordered signature rules.

A rule is a regular expression over a text's words, with a keyword that must occur before
the expression is tried and a priority. Rules find licenses by name, by SPDX identifier and
by the sentences that only their texts contain. Detections that lie inside a longer one are
suppressed; of two over the same words the higher priority stays. All of it is DataFrame
expressions within one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that settle a license by themselves, and their labels.
NOTICES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, keyword, and how the license is named, as lower-case words. Every way to write a
# name contains its keyword.
LICENSES = [
    ("apache-1.1", "apache", r"apache(?: software)? license(?: version)? 1 1"),
    ("apache-2", "apache", r"apache(?: software)? (?:license )?(?:version |v)?2(?: 0)?(?: license)?"),
    ("mit", "mit", r"mit(?: x11)? licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("isc", "isc", r"isc licen[cs]e"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|bsd 3 clause|3 clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("gpl-2", "general public", r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)2(?: 0)?"),
    ("gpl-3", "general public", r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version |v)3(?: 0)?"),
    ("gpl", "general public", r"gnu general public license"),
    ("gpl-2", "gpl", r"gpl ?(?:version |v)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gpl", r"gpl ?(?:version |v)?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.1", "lesser general", r"gnu lesser general public license (?:version |v)2 1"),
    ("lgpl-3", "lesser general", r"gnu lesser general public license (?:version |v)3(?: 0)?"),
    ("lgpl", "lesser general", r"gnu lesser general public license"),
    ("agpl-3", "affero", r"gnu affero general public license(?: (?:version |v)3(?: 0)?)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license (?:version |v)?1 1"),
    ("mpl-2", "mozilla", r"mozilla public license(?: (?:version |v)?2(?: 0)?)?"),
    ("epl-1", "eclipse", r"eclipse public license (?:version |v)?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public license(?: (?:version |v)?2(?: 0)?)?"),
    ("cddl", "development and distribution", r"common development and distribution license(?: (?:version |v)?1 [01])?"),
    ("eupl", "european union", r"european union public licen[cs]e(?: (?:version |v)?1 [0-2])?"),
    ("artistic-2", "artistic", r"artistic license(?: (?:version |v)?2(?: 0)?)?"),
    ("boost-1", "boost", r"boost software license(?: (?:version |v)?1(?: 0)?)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("python-2", "python", r"python software foundation license(?: (?:version |v)?2)?"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("ofl-1.1", "open font", r"sil open font license(?: (?:version |v)?1 1)?"),
    ("odbl", "open database", r"open database license(?: (?:version |v)?1 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "what the", r"do what the fuck you want to public license"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial(?: [1-4] [05])?(?: international| unported)?(?: license)?"),
]
# Label, keyword and SPDX identifier, as lower-case words.
SPDX = [
    ("0bsd", "0bsd", r"0bsd"),
    ("afl-3", "afl", r"afl 3 0"),
    ("agpl-3", "agpl", r"agpl 3 0(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache 1 1"),
    ("apache-2", "apache", r"apache 2 0"),
    ("artistic-2", "artistic", r"artistic 2 0"),
    ("boost-1", "bsl", r"bsl 1 0"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause"),
    ("busl-1.1", "busl", r"busl 1 1"),
    ("cc0", "cc0", r"cc0 1 0"),
    ("cc-by", "cc by", r"cc by [1-4] [05]"),
    ("cc-by-nc", "cc by nc", r"cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "cc by nd", r"cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc by sa", r"cc by sa [1-4] [05]"),
    ("cddl", "cddl", r"cddl 1 [01]"),
    ("curl", "curl", r"curl"),
    ("epl-1", "epl", r"epl 1 0"),
    ("epl-2", "epl", r"epl 2 0"),
    ("eupl", "eupl", r"eupl 1 [0-2]"),
    ("gpl-1", "gpl", r"gpl 1 0(?: only| or later)?"),
    ("gpl-2", "gpl", r"gpl 2 0(?: only| or later)?"),
    ("gpl-3", "gpl", r"gpl 3 0(?: only| or later)?"),
    ("hpnd", "hpnd", r"hpnd"),
    ("isc", "isc", r"isc"),
    ("lgpl-2", "lgpl", r"lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", r"lgpl 3 0(?: only| or later)?"),
    ("mit", "mit", r"mit"),
    ("mit-0", "mit 0", r"mit 0"),
    ("mpl-1.1", "mpl", r"mpl 1 1"),
    ("mpl-2", "mpl", r"mpl 2 0(?: no copyleft exception)?"),
    ("ms-pl", "ms pl", r"ms pl"),
    ("ncsa", "ncsa", r"ncsa"),
    ("odbl", "odbl", r"odbl 1 0"),
    ("ofl-1.1", "ofl", r"ofl 1 1(?: no rfn| rfn)?"),
    ("openssl", "openssl", r"openssl"),
    ("osl-3", "osl", r"osl 3 0"),
    ("php-3", "php", r"php 3 01?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python-2", "psf", r"psf 2 0"),
    ("python-2", "python", r"python 2 0(?: 1)?"),
    ("ruby", "ruby", r"ruby"),
    ("unicode-3", "unicode", r"unicode 3 0"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1", "upl", r"upl 1 0"),
    ("vim", "vim", r"vim"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib"),
]
# An expression can join identifiers: "(GPL-2.0 WITH Linux-syscall-note) OR MIT".
_JOINED = rf"(?:{'|'.join(name for _, _, name in SPDX)}) (?:with [a-z0-9 ]{{1,60}} )?(?:or|and) "
# Spelled out, as a lookbehind needs a known length.
SPDX_FIELD = f"(?<=spdx license identifier {f'(?:{_JOINED})?' * 4})"

_BSD = r"redistribution and use in source and binary forms"
_GRANT = r"permission is hereby granted free of charge"
_WORDS = r"(?:[^ ]+ ){0,200}?"
# Label, keyword, and a sentence of the license's own text. The longest one found decides
# between licenses that begin alike.
SENTENCES = [
    ("mit", _GRANT, _GRANT),
    ("boost-1", _GRANT, rf"{_GRANT} to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", _GRANT, rf"{_GRANT} to any person obtaining a copy of the font software"),
    ("unicode-3", _GRANT, rf"{_GRANT} to any person obtaining a copy of (?:the unicode )?data files"),
    ("bsd", _BSD, _BSD),
    ("bsd-2-clause", _BSD, rf"{_BSD} {_WORDS}materials provided with the distribution this software is provided"),
    ("bsd-3-clause", _BSD, rf"{_BSD} {_WORDS}materials provided with the distribution (?:3 )?neither the names? "
        rf"{_WORDS}endorse or promote products derived from this software"),
    ("bsd-4-clause", _BSD, rf"{_BSD} {_WORDS}materials provided with the distribution (?:3 )?all advertising materials "
        rf"{_WORDS}endorse or promote products derived from this software"),
    ("apache-1.1", _BSD, rf"{_BSD} {_WORDS}this product includes software developed by the apache software foundation"),
    ("isc", "permission to use copy modify", r"permission to use copy modify(?: and)?(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("0bsd", "permission to use copy modify", r"permission to use copy modify(?: and)?(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("postgresql", "without a written agreement", r"for any purpose without fee and without a written agreement is hereby granted"),
    ("zlib", "permission is granted to anyone", r"permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("unlicense", "unencumbered software", r"free and unencumbered software released into the public domain"),
    ("apache-2", "each contributor hereby grants", r"subject to the terms and conditions of this license each contributor hereby grants to you"),
]
# How a notice introduces the name, and how sure that makes it: priority in hundredths.
INTRODUCTIONS = [
    (90, r"(?:this|the) (?:work|software|program|project|file|document|library|text|code) is (?:licensed|released|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the )?"),
    (85, r"(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?"),
    (80, r"(?:subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?"),
    (50, r""),
]
MARK, END = "\x01", "\x02"


def signature_rules() -> list[tuple[str, str, str, int]]:
    """Label, keyword, expression and priority of the rules for names and sentences.

    An introduction finds no further names; it makes a detection surer.
    """
    named = [
        (label, keyword, f"(?<= ){intro}{name}(?= )", priority)
        for label, keyword, name in LICENSES
        for priority, intro in INTRODUCTIONS
    ]
    return named + [(label, keyword, f"(?<= ){sentence}(?= )", 90) for label, keyword, sentence in SENTENCES]


def spdx_rules() -> list[tuple[str, str, str, int]]:
    """As :func:`signature_rules`, for identifiers in an SPDX field."""
    return [(label, keyword, f"(?<= )(?={name} ){SPDX_FIELD}{name}(?= )", 95) for label, keyword, name in SPDX]


def _rule_array(rules: list[tuple[str, str, str, int]]) -> Column:
    names = ("label", "key", "rule", "priority")
    return F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(names, rule))) for rule in rules))


def _spans(words: str, expression: Column, label: Column, priority: Column) -> Column:
    """First and last word of each match, from 0, as structs ready for suppression."""
    marked = F.regexp_replace(words, expression, F.lit(f"{MARK}$0{END}"))
    parts = F.split(marked, " ")  # part 0 is the empty one before the first word
    places = lambda sign: F.array_compact(
        F.transform(parts, lambda w, i: F.when(F.contains(w, F.lit(sign)), i - 1))
    )
    spans = F.zip_with(
        places(MARK),
        places(END),
        lambda a, b: F.struct(a.alias("first"), (-b).alias("minus_last"), (-priority).alias("minus_priority"), label.alias("label")),
    )
    return F.when(F.rlike(words, expression), spans).otherwise(F.slice(spans, 1, 0))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License notices per row of ``documents``.

    Returns ``doc_id``, ``n_words``; ``n_base``, ``first_word``, ``last_word`` and
    ``base_labels`` for the phrases of ``NOTICES``; ``labels``, which adds those of the
    signature rules; and ``score``, the priority of the surest one from 0 to 1. A null
    text counts as empty.
    """
    lower = F.lower(F.coalesce("text", F.lit("")))
    other = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    # A text without any of these holds no license notice, and its words are only counted.
    named = F.rlike("lower", F.lit("licen|public|creative|commons|spdx|cc0|gpl|bsd|apache|cc[^a-z0-9]+by|permission|redistribution|written"))
    words = F.concat(F.lit(" "), F.trim(F.regexp_replace("lower", other, " ")), F.lit(" "))
    texts = documents.select("doc_id", lower.alias("lower")).select(
        "doc_id",
        F.regexp_count("lower", F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")).cast("long").alias("n_words"),
        F.when(named, words).alias("words"),
    )
    base = F.concat(*(_spans("words", F.lit(f"(?<= ){p}(?= )"), F.lit(label), F.lit(100)) for p, label in NOTICES.items()))
    matching = lambda rules: F.filter(_rule_array(rules), lambda r: F.contains("words", r["key"]) & F.rlike("words", r["rule"]))
    named_rules = matching(signature_rules())
    with_spdx = F.concat(named_rules, matching(spdx_rules()))
    tried = F.when(F.contains("words", F.lit("spdx license identifier")), with_spdx).otherwise(named_rules)
    spans = F.flatten(F.transform(tried, lambda r: _spans("words", r["rule"], r["label"], r["priority"])))
    found = texts.select(
        "doc_id", "n_words",
        F.when(F.col("words").isNotNull(), base).alias("base"),
        F.when(F.col("words").isNotNull(), F.sort_array(spans)).alias("spans"),
    )
    # In this order, a detection lies inside an earlier one if that reaches as far.
    nothing = F.struct(F.lit(-1).alias("reach"), F.lit(0).alias("priority"), F.array().cast("array<string>").alias("labels"))
    outer = F.aggregate(
        "spans",
        nothing,
        lambda kept, s: F.when(-s["minus_last"] <= kept["reach"], kept).otherwise(
            F.struct(
                (-s["minus_last"]).alias("reach"),
                F.greatest(kept["priority"], -s["minus_priority"]).alias("priority"),
                F.array_union(kept["labels"], F.array(s["label"])).alias("labels"),
            )
        ),
    )
    base_labels = F.coalesce(F.array_distinct(F.col("base.label")), F.array().cast("array<string>"))
    found = found.select("doc_id", "n_words", "base", base_labels.alias("base_labels"), F.coalesce(outer, nothing).alias("outer"))
    return found.select(
        "doc_id",
        "n_words",
        F.coalesce(F.size("base"), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(F.col("base.first")).cast("long").alias("first_word"),
        F.array_max(F.col("base.first")).cast("long").alias("last_word"),
        F.array_join(F.sort_array("base_labels"), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union("base_labels", "outer.labels")), ",").alias("labels"),
        F.when(F.size("base_labels") > 0, 1.0).otherwise(F.col("outer.priority") / 100).cast("double").alias("score"),
    )
