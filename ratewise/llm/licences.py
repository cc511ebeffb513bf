"""Licence detection by ordered signature rules.

A rule is a pattern over the words of a text.  It is tried only where its
keyword occurs, and the whole set only on texts that pass a cheap filter.
Where detections overlap, one that lies inside the span of an earlier, more
specific rule is dropped.  Everything runs as column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters and digits after A-Z are lowered; everything beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Label, keyword that every mention holds, and how the licence is named, in lower-case words.
LICENCES = [
    ("agpl-3", "affero", "(?:gnu )?affero general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public licen[cs]e"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? v?2 1"),
    ("lgpl-3", "lesser", "(?:gnu )?lesser general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("agpl-3", "agpl", "(?:gnu )?agpl(?: version)? ?v? ?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("lgpl-2.1", "lgpl", "(?:gnu )?lgpl(?: version)? ?v? ?2 1"),
    ("lgpl-3", "lgpl", "(?:gnu )?lgpl(?: version)? ?v? ?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?: ?v?[23])?(?: [01])?"),
    ("gpl-2", "general", "(?:gnu )?general public licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "general", "(?:gnu )?general public licen[cs]e(?: version| v)? v?3(?: 0)?"),
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? v?3(?: 0)?"),
    ("gpl-2", "gplv2", "gplv2(?: 0)?"),
    ("gpl-2", "gpl2", "gpl2"),
    ("gpl-3", "gplv3", "gplv3(?: 0)?"),
    ("gpl-3", "gpl3", "gpl3"),
    ("gpl", "general", "gnu general public licen[cs]e"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("apache-2", "apache", "apache(?: software)? licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("apache-2", "apache", "apache 2(?: 0)?"),
    ("apache-1.1", "apache", "apache(?: software)? licen[cs]e(?: version| v)? v?1 1"),
    ("mit", "mit", "mit licen[cs]e"),
    ("mit", "mit", "mit licen[cs]ed"),
    ("mit", "expat", "expat licen[cs]e"),
    ("bsd-4-clause", "bsd", "(?:4 clause|original) bsd licen[cs]e"),
    ("bsd-3-clause", "bsd", "(?:3 clause|new|revised|modified) bsd licen[cs]e"),
    ("bsd-3-clause", "bsd", "bsd 3 clause(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", "(?:2 clause|simplified|free) bsd licen[cs]e"),
    ("bsd-2-clause", "bsd", "bsd 2 clause(?: licen[cs]e)?"),
    ("bsd", "bsd", "bsd licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("mpl-2", "mozilla", "mozilla public licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("mpl-1.1", "mozilla", "mozilla public licen[cs]e(?: version| v)? v?1 1"),
    ("mpl-2", "mpl", "mpl(?: version)? ?v? ?2(?: 0)?"),
    ("mpl-1.1", "mpl", "mpl(?: version)? ?v? ?1 1"),
    ("epl-2", "eclipse", "eclipse public licen[cs]e(?: version| v)? v?2(?: 0)?"),
    ("epl-1", "eclipse", "eclipse public licen[cs]e(?: version| v)? v?1(?: 0)?"),
    ("cddl", "distribution", "common development and distribution licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("boost-1", "boost", "boost software licen[cs]e(?: version 1(?: 0)?)?"),
    ("artistic-2", "artistic", "artistic licen[cs]e 2(?: 0)?"),
    ("eupl", "european", "european union public licen[cs]e"),
    ("ofl-1.1", "font", "sil open font licen[cs]e(?: version 1 1)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("gfdl", "documentation", "gnu free documentation licen[cs]e"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by(?: [234] [05])"),
    ("cc0", "cc0", "cc0(?: 1 0)?"),
    ("cc-by-nc-sa", "creative", "creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike"),
    ("cc-by", "creative", "creative commons attribution"),
    ("all-rights-reserved", "reserved", "all rights reserved"),
]
# Label, keyword and SPDX id, in lower-case words; longer ids stand before those they begin with.
SPDX_IDS = [
    ("agpl-3", "agpl", "agpl 3 0(?: only| or later)?"),
    ("lgpl-2", "lgpl", "lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", "lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", "lgpl 3 0(?: only| or later)?"),
    ("gpl-1", "gpl", "gpl 1 0(?: only| or later)?"),
    ("gpl-2", "gpl", "gpl 2 0(?: only| or later)?"),
    ("gpl-3", "gpl", "gpl 3 0(?: only| or later)?"),
    ("gfdl", "gfdl", "gfdl 1 [123](?: only| or later)?"),
    ("apache-1.1", "apache", "apache 1 1"),
    ("apache-2", "apache", "apache 2 0"),
    ("mit-0", "mit", "mit 0"),
    ("mit", "mit", "mit"),
    ("0bsd", "0bsd", "0bsd"),
    ("bsd-2-clause", "bsd", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "bsd 4 clause"),
    ("isc", "isc", "isc"),
    ("mpl-1.1", "mpl", "mpl 1 1"),
    ("mpl-2", "mpl", "mpl 2 0"),
    ("epl-1", "epl", "epl 1 0"),
    ("epl-2", "epl", "epl 2 0"),
    ("eupl", "eupl", "eupl 1 [012]"),
    ("cddl", "cddl", "cddl 1 [01]"),
    ("zlib", "zlib", "zlib"),
    ("boost-1", "bsl", "bsl 1 0"),
    ("artistic-2", "artistic", "artistic 2 0"),
    ("ofl-1.1", "ofl", "ofl 1 1"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("cc0", "cc0", "cc0 1 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc", "cc by nc sa [1-4] [05]"),
    ("cc-by-nc", "cc", "cc by nc [1-4] [05]"),
    ("cc-by-nd", "cc", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc", "cc by sa [1-4] [05]"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
]
_GNU_NOTICE = "general public licen[cs]e as published by the free software foundation(?: either)? version"
# Label, keyword and words that stand only in the text or the notice of one licence, or in its address.
SENTENCES = [
    ("boost-1", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("ofl-1.1", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "hereby", "permission is hereby granted free of charge"),
    ("mit", "substantial", "this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd-4-clause", "mentioning", "all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "endorse", "neither the name(?: [^ ]+){1,20} contributors may be used to endorse or promote products"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    ("bsd", "redistributions", "redistributions of source code must retain the above copyright notice"),
    ("apache-2", "apache", "apache org licenses license 2 0"),
    ("apache-2", "basis", "software distributed under the license is distributed on an as is basis"),
    ("agpl-3", "affero", f"affero {_GNU_NOTICE} 3"),
    ("lgpl-2.1", "lesser", f"lesser {_GNU_NOTICE} 2 1"),
    ("lgpl-3", "lesser", f"lesser {_GNU_NOTICE} 3"),
    ("lgpl-2", "library", f"library {_GNU_NOTICE} 2"),
    ("gpl-2", "general", f"gnu {_GNU_NOTICE} 2"),
    ("gpl-3", "general", f"gnu {_GNU_NOTICE} 3"),
    ("agpl-3", "copyleft", "affero general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-3", "copyleft", "gnu general public license is a free copyleft license for software and other kinds of works"),
    ("gpl-2", "general", "gnu general public license is intended to guarantee your freedom to share and change free software"),
    ("mpl-2", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("zlib", "misrepresented", "altered source versions must be plainly marked as such and must not be misrepresented"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived", "waived all copyright and related or neighboring rights"),
    ("cc0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-by-nc-nd", "creativecommons", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
]
# How a text refers to a licence, from the surest to a bare mention, and how sure that makes the finding.
REFERENCES = [
    ("(?:licensed|released|distributed|published|available|provided) under(?: the)?(?: terms of(?: the)?)? {}", 0.95),
    ("(?:subject to|covered by|governed by)(?: the)?(?: terms of(?: the)?)? {}", 0.9),
    ("(?:licen[cs]e|licensing) (?:is )?(?:the )?{}", 0.85),
    ("under(?: the)?(?: terms of(?: the)?)? {}", 0.8),
    ("{}", 0.6),
]


@dataclass(frozen=True)
class Rule:
    """``pattern`` matches lower-case words joined by single spaces; earlier rules win over later ones inside them."""

    label: str
    keyword: str
    pattern: str
    score: float


RULES = (
    *(Rule(label, keyword, f"spdx licen[cs]e identifier {name}", 1.0) for label, keyword, name in SPDX_IDS),
    *(Rule(label, keyword, words, 0.95) for label, keyword, words in SENTENCES),
    *(Rule(label, keyword, reference.format(name), score) for reference, score in REFERENCES for label, keyword, name in LICENCES),
)
# Phrases whose every place is reported, whatever else matches there.
PHRASES = (
    Rule("mit", "mit", "under the mit license", 1.0),
    Rule("apache-2", "apache", "apache license version 2", 1.0),
    Rule("cc-by-nc", "cc", "cc by nc", 1.0),
)

# Some word with one of these lies in every text that a rule or phrase can match.
_HINTS = ("licen", "gpl", "apache", "bsd", "unlicense", "wtfpl", "cc0", "creative", "reserved") + (
    "hereby", "substantial", "mentioning", "endorse", "redistribution", "misrepresented", "unencumbered", "waived"
)
_CC = r"(?<![0-9a-z])cc[\x00-\x2F\x3A-\x60\x7B-\x7F]+by(?![0-9a-z])"
_MPL = r"(?<![0-9a-z])mpl(?![a-uw-z])"
_START, _END = "\x01", "\x02"


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _rule_table(rules: tuple[Rule, ...]) -> Column:
    return F.array(
        *[
            F.struct(
                F.lit(order).alias("order"),
                F.lit(f" {r.keyword}").alias("keyword"),
                F.lit(f" {r.pattern}(?= )").alias("pattern"),
                F.lit(r.label).alias("label"),
                F.lit(r.score).alias("score"),
            )
            for order, r in enumerate(rules)
        ]
    )


def _places(words: Column, rule: Column) -> Column:
    """Where a rule matches ``words``, which has a space before every word and at the end."""
    parts = F.split(F.regexp_replace(words, rule["pattern"], F.lit(f"{_START}$0{_END}")), _START)
    none = F.array().cast("array<struct<order:int,first:int,last:int,label:string,score:double>>")

    def add(done: Column, part: Column) -> Column:
        length = _spaces(F.substring_index(part, _END, 1))
        place = F.struct(
            rule["order"].alias("order"),
            done["words"].alias("first"),
            (done["words"] + length - 1).alias("last"),
            rule["label"].alias("label"),
            rule["score"].alias("score"),
        )
        return F.struct((done["words"] + _spaces(part)).alias("words"), F.concat(done["found"], F.array(place)).alias("found"))

    before = F.struct(_spaces(parts[0]).alias("words"), none.alias("found"))
    return F.aggregate(F.slice(parts, F.lit(2), F.size(parts)), before, add, lambda done: done["found"])


def _detect(words: Column, rules: tuple[Rule, ...]) -> Column:
    gated = F.filter(_rule_table(rules), lambda r: F.contains(words, r["keyword"]))
    return F.flatten(F.transform(gated, lambda r: _places(words, r)))


def scan_licences(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``doc_id, n_words, phrases, detections``.

    ``phrases`` and ``detections`` are arrays of ``first`` and ``last`` word
    (counted from 0), ``label``, ``score`` and the ``order`` of the rule; they
    are empty where nothing is found, also for NULL and empty texts.  Every
    input row gives one row; other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lower = F.lower(text)
    hinted = F.lit(False)
    for hint in _HINTS:
        hinted = hinted | F.contains(lower, F.lit(hint))
    hinted = hinted | (F.contains(lower, F.lit("cc")) & lower.rlike(_CC)) | (F.contains(lower, F.lit("mpl")) & lower.rlike(_MPL))
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        F.regexp_count(text, F.lit(r"[0-9A-Za-z[^\x00-\x7F]]+")).cast("long").alias("n_words"),
        F.when(
            hinted,
            F.regexp_replace(F.concat(F.lit(" "), F.translate(text, _CAPITALS, _CAPITALS.lower()), F.lit(" ")), _NO_WORD, " "),
        ).alias("words"),
    )
    none = F.array().cast("array<struct<order:int,first:int,last:int,label:string,score:double>>")
    found = rows.select(
        "doc_id",
        "n_words",
        F.when(F.col("words").isNotNull(), _detect(F.col("words"), PHRASES)).otherwise(none).alias("phrases"),
        F.when(F.col("words").isNotNull(), _detect(F.col("words"), RULES)).otherwise(none).alias("all"),
    )

    def inside_earlier(one: Column) -> Column:
        return F.exists(
            "all", lambda o: (o["order"] < one["order"]) & (o["first"] <= one["first"]) & (o["last"] >= one["last"])
        )

    return found.select("doc_id", "n_words", "phrases", F.filter("all", lambda d: ~inside_earlier(d)).alias("detections"))


def licence_report(scanned: DataFrame) -> DataFrame:
    """One line per scanned document: how many phrases, between which words, all labels, and the surest score."""

    def labels(*found: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.concat(*[F.transform(c, lambda d: d["label"]) for c in found]))), ",")

    starts = F.transform("phrases", lambda d: d["first"])
    scores = F.transform(F.concat("phrases", "detections"), lambda d: d["score"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels("phrases").alias("base_labels"),
        labels("phrases", "detections").alias("labels"),
        F.coalesce(F.array_max(scores), F.lit(0.0)).alias("score"),
    )
