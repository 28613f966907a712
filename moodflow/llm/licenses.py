"""License statements in texts, found by ordered signature rules.

A text is brought to lower-case words with single spaces.  Rules are regular
expressions over that form: license names in all the ways of stating a license, and
sentences of license texts and notices.  A rule runs only where its keywords stand, each
hit is an interval of words, and a hit inside an interval found by a rule of the
same or a higher priority is dropped, so "gnu general public license version 3"
is not also reported as some public license.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# License labels and how texts name them, as words in lower case; a rule for a name runs only where one of the words after it stands.
NAMES = {
    "mit": ("(mit|expat)( x11)?", " mit ", " expat "),
    "apache": ("apache( software)?( license)?", " apache "),
    "apache-1.1": ("apache( software)?( license)?( version)? 1 1", " apache "),
    "apache-2": ("apache( software)?( license)?( version)? 2( 0)?", " apache "),
    "gpl": ("(gnu )?(general public license|gpl)", " gpl ", " general public license "),
    "gpl-1": ("(gnu )?(general public license|gpl)( version| v)? ?v?1( 0)?", " gpl", " general public license "),
    "gpl-2": ("(gnu )?(general public license|gpl)( version| v)? ?v?2( 0)?", " gpl", " general public license "),
    "gpl-3": ("(gnu )?(general public license|gpl)( version| v)? ?v?3( 0)?", " gpl", " general public license "),
    "lgpl": ("(gnu )?((library|lesser) general public license|lgpl)", " lgpl ", " general public license "),
    "lgpl-2": ("(gnu )?(library|lesser) general public license( version)? 2( 0)?", " general public license "),
    "lgpl-2.1": ("(gnu )?(lesser general public license|lgpl)( version| v)? ?v?2 1", " lgpl", " general public license "),
    "lgpl-3": ("(gnu )?(lesser general public license|lgpl)( version| v)? ?v?3( 0)?", " lgpl", " general public license "),
    "agpl": ("(gnu )?(affero general public license|agpl)", " agpl ", " affero "),
    "agpl-3": ("(gnu )?(affero general public license|agpl)( version| v)? ?v?3( 0)?", " agpl", " affero "),
    "gfdl": ("(gnu )?free documentation license( version 1 [123])?", " free documentation license "),
    "bsd": ("bsd( style)?", " bsd "),
    "bsd-2": ("(bsd 2 clause|(two|2) clause bsd|simplified bsd|freebsd)", " bsd ", " freebsd "),
    "bsd-3": ("(bsd 3 clause|(three|3) clause bsd|new bsd|modified bsd)", " bsd "),
    "bsd-4": ("(bsd 4 clause|(four|4) clause bsd|original bsd)", " bsd "),
    "0bsd": ("(0bsd|bsd zero clause|zero clause bsd)", " 0bsd ", " bsd "),
    "isc": ("(isc|internet systems consortium)", " isc ", " internet systems consortium "),
    "mpl": ("(mozilla public license|mpl)", " mozilla ", " mpl "),
    "mpl-1.1": ("(mozilla public license|mpl)( version| v)? 1 1", " mozilla ", " mpl "),
    "mpl-2": ("(mozilla public license|mpl)( version| v)? 2( 0)?", " mozilla ", " mpl "),
    "epl": ("(eclipse public license|epl)", " eclipse ", " epl "),
    "epl-1": ("(eclipse public license|epl)( version| v)? ?v?1( 0)?", " eclipse ", " epl"),
    "epl-2": ("(eclipse public license|epl)( version| v)? ?v?2( 0)?", " eclipse ", " epl"),
    "cddl-1": ("(common development and distribution license|cddl)( version)? 1( 0)?", " common development ", " cddl "),
    "cpl-1": ("common public license( version)? 1( 0)?", " common public license "),
    "artistic-1": ("artistic license( version)? 1( 0)?", " artistic license "),
    "artistic-2": ("artistic license( version)? 2( 0)?", " artistic license "),
    "bsl-1": ("boost software license( version)? 1( 0)?", " boost software license "),
    "zlib": ("zlib( libpng)?", " zlib "),
    "unlicense": ("(the )?unlicense", " unlicense "),
    "wtfpl": ("(wtfpl|do what the fuck you want to public license)", " wtfpl ", " do what the fuck "),
    "ofl-1.1": ("(sil )?open font license( version)? 1 1", " open font license "),
    "eupl-1.2": ("(european union public licen[cs]e|eupl)( version| v)? ?v?1 2", " european union public ", " eupl"),
    "python-2": ("(psf|python software foundation)( license)?( version)?( 2)?", " psf ", " python software foundation "),
    "php-3": ("php license( version)? 3( 01?)?", " php license "),
    "postgresql": ("postgresql", " postgresql "),
    "odbl": ("(open database license|odbl)( 1 0)?", " open database license ", " odbl "),
    "cc0": ("(cc0|cc zero|creative commons zero)( 1 0)?", " cc0 ", " cc zero ", " creative commons zero "),
    "cc-by": ("(cc by|creative commons attribution)( [1-4] [05])?", " cc by ", " creative commons "),
    "cc-by-sa": ("(cc by sa|creative commons attribution share ?alike)( [1-4] [05])?", " cc by sa ", " creative commons "),
    "cc-by-nd": ("(cc by nd|creative commons attribution no ?deriv(ative)?s)( [1-4] [05])?", " cc by nd ", " creative commons "),
    "cc-by-nc": ("(cc by nc|creative commons attribution non ?commercial)( [1-4] [05])?", " cc by nc ", " creative commons "),
    "cc-by-nc-sa": ("(cc by nc sa|creative commons attribution non ?commercial share ?alike)( [1-4] [05])?", " cc by nc sa ", " creative commons "),
    "cc-by-nc-nd": ("(cc by nc nd|creative commons attribution non ?commercial no ?deriv(ative)?s)( [1-4] [05])?", " cc by nc nd ", " creative commons "),
}

UNDER = (" licensed under ", " released under ", " distributed under ", " available under ", " published under ")
ANY_UNDER = "(licensed|released|distributed|available|published) under"

# Ways of stating a license: expression with its name in place of {}, priority, confidence, and words of which it needs one.
# The second of two licenses to choose from has a lower priority, so that it does not take the place of the first.
STATEMENTS = [
    (r"spdx license identifier {}", 4, 1.0, (" spdx license ",)),
    (r"(this|the) [a-z]+ (is|are) " + ANY_UNDER + r" (the )?(terms of (the )?)?{}( licen[cs]e)?", 3, 0.95, UNDER),
    (ANY_UNDER + r" (the )?(terms of (the )?)?{}( licen[cs]e)?", 3, 0.9, UNDER),
    (r"subject to (the )?(terms of (the )?)?{}( licen[cs]e)?", 3, 0.85, (" subject to ",)),
    (r"under the terms of (the )?{}( licen[cs]e)?", 2, 0.8, (" under the terms of ",)),
    (ANY_UNDER + r" ([^ ]+ ){{1,8}}?or (the )?{}( licen[cs]e)?", 2, 0.8, UNDER),
    (r"licen[cs]e {}", 2, 0.7, (" licen",)),
    (r"{} licen[cs]e", 2, 0.7, (" licen",)),
]

# Sentences of license texts and of the notices that files carry: label, words that open the search, and the sentence.
GNU_NOTICE = "redistribute it and or modify it under the terms of the gnu {} as published by the free software foundation (either )?version {}( of the license)?"
MODIFY = " redistribute it and or modify "
SIGNATURES = [
    ("mit", " permission is hereby granted ", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1", " permission is hereby granted ", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl-1.1", " permission is hereby granted ", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", " with or without fee ", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    ("0bsd", " with or without fee ", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("bsd", " redistribution and use ", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3", " endorse or promote ", "neither the name of ([^ ]+ ){1,20}?(nor the names of its contributors )?may be used to endorse or promote products derived from this software"),
    ("bsd-4", " all advertising materials ", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2", " may not use this file ", "you may not use this file except in compliance with the license"),
    ("apache-2", " apache org licenses ", "(www )?apache org licenses license 2 0"),
    ("gpl-2", MODIFY, GNU_NOTICE.format("general public license", "2")),
    ("gpl-3", MODIFY, GNU_NOTICE.format("general public license", "3")),
    ("lgpl-2", MODIFY, GNU_NOTICE.format("library general public license", "2")),
    ("lgpl-2.1", MODIFY, GNU_NOTICE.format("lesser general public license", "2 1")),
    ("lgpl-3", MODIFY, GNU_NOTICE.format("lesser general public license", "3")),
    ("agpl-3", MODIFY, GNU_NOTICE.format("affero general public license", "3")),
    ("gfdl", " free documentation license ", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
    ("mpl-2", " this source code form ", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("mpl-1.1", " the contents of this file ", "the contents of this file are subject to the mozilla public license version 1 1"),
    ("epl-2", " accompanying materials ", "this program and the accompanying materials are made available under the terms of the eclipse public license( v)? ?v?2 0"),
    ("epl-1", " accompanying materials ", "this program and the accompanying materials are made available under the terms of the eclipse public license( v)? ?v?1 0"),
    ("unlicense", " unencumbered software ", "this is free and unencumbered software released into the public domain"),
    ("zlib", " held liable ", "this software is provided as is without any express or implied warranty in no event will the authors? be held liable"),
    ("wtfpl", " what the fuck ", "you just do what the fuck you want to"),
    ("cc0", " publicdomain zero ", "creativecommons org publicdomain zero 1 0"),
    ("cc-by", " creativecommons org ", "creativecommons org licenses by [1-4] [05]"),
    ("cc-by-sa", " creativecommons org ", "creativecommons org licenses by sa [1-4] [05]"),
    ("cc-by-nd", " creativecommons org ", "creativecommons org licenses by nd [1-4] [05]"),
    ("cc-by-nc", " creativecommons org ", "creativecommons org licenses by nc [1-4] [05]"),
    ("cc-by-nc-sa", " creativecommons org ", "creativecommons org licenses by nc sa [1-4] [05]"),
    ("cc-by-nc-nd", " creativecommons org ", "creativecommons org licenses by nc nd [1-4] [05]"),
]

# Phrases that are always reported, whatever stands around them.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Rule(NamedTuple):
    pattern: str
    label: str
    priority: int
    confidence: float
    needs: tuple[str, ...]
    names: tuple[str, ...]
    phrase: bool


def rules() -> list[Rule]:
    """All rules in order; of two hits on the same words the earlier rule's stays."""
    found = [Rule(f" {p}(?= )", label, 5, 0.9, (f" {p} ",), (f" {p} ",), True) for p, label in PHRASES.items()]
    found += [Rule(f" {sentence}(?= )", label, 4, 1.0, (opens,), (opens,), False) for label, opens, sentence in SIGNATURES]
    for pattern, priority, confidence, keywords in STATEMENTS:
        found += [Rule(f" {pattern.format(name)}(?= )", label, priority, confidence, keywords, named, False) for label, (name, *named) in NAMES.items()]
    return found


def gate_keywords() -> list[str]:
    """The rules' keywords without those that hold another one: a text with none of them holds no statement."""
    every = {k for r in rules() for k in r.needs}
    return sorted(k for k in every if not any(other in k for other in every - {k}))


def _literal(own: list[Rule]) -> Column:
    return F.array(*[F.struct(*[F.lit(list(v) if k in ("needs", "names") else v).alias(k) for k, v in r._asdict().items()], F.lit(i).alias("number")) for i, r in enumerate(own)])


# Each rule's hits as intervals of words.  What lies between hits is split off by the same expression; a word has one space before it.
HITS = """
transform(filter(rules, r -> arrays_overlap(r.needs, present) and arrays_overlap(r.names, present)), r -> aggregate(
  zip_with(split(words, r.pattern, -1), regexp_extract_all(words, r.pattern, 0), (gap, hit) -> struct(gap, hit)),
  struct(0 as at, cast(array() as array<struct<start:int,stop:int,label:string,priority:int,confidence:double,phrase:boolean,number:int>>) as hits),
  (s, x) -> struct(
    s.at + regexp_count(x.gap, ' ') + coalesce(regexp_count(x.hit, ' '), 0) as at,
    if(x.hit is null, s.hits, concat(s.hits, array(struct(
      s.at + regexp_count(x.gap, ' ') as start,
      s.at + regexp_count(x.gap, ' ') + regexp_count(x.hit, ' ') as stop,
      r.label as label, r.priority as priority, cast(r.confidence as double) as confidence, r.phrase as phrase, r.number as number)))) as hits),
  s -> s.hits))
"""

IN_ORDER = """
array_sort(flatten(hits), (a, b) -> case
  when a.start != b.start then a.start - b.start
  when a.stop != b.stop then b.stop - a.stop
  when a.priority != b.priority then b.priority - a.priority
  else a.number - b.number end)
"""

# Going by start, a hit lies inside an earlier one if that one stops no sooner.  furthest[p] is the last stop of priority p or more.
KEPT = """
aggregate(hits,
  struct(array_repeat(-1, 5) as furthest, slice(hits, 1, 0) as kept),
  (s, h) -> if(not h.phrase and element_at(s.furthest, h.priority) >= h.stop, s, struct(
    transform(s.furthest, (f, p) -> if(p < h.priority, greatest(f, h.stop), f)) as furthest,
    concat(s.kept, array(h)) as kept)),
  s -> s.kept)
"""


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``licenses``: (start, stop, label, priority, confidence, phrase, number) in text order.

    Words are runs of ASCII letters and digits and all other letters and signs
    beyond ASCII; start and stop count words from 0.  Null and empty texts have
    no words and an empty list.  Columns of these names are replaced.
    """
    docs = docs.drop("n_words", "licenses")
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), ascii_uppercase, ascii_lowercase)
    words = F.concat(F.lit(" "), F.btrim(F.regexp_replace(lowered, SEPARATORS, " ")), F.lit(" "))
    gate = F.lit(False)
    for keyword in gate_keywords():
        gate = gate | F.contains(F.col("words"), F.lit(keyword))
    keywords = sorted({k for r in rules() for k in (*r.needs, *r.names)})
    none = F.expr("cast(array() as array<struct<start:int,stop:int,label:string,priority:int,confidence:double,phrase:boolean,number:int>>)")
    n_words = F.when(F.length("words") <= 2, 0).otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) - 1)
    # The row itself is kept in one column, so that its names and those used here never meet.
    return (
        docs.select(F.struct(*docs.columns).alias("row"), words.alias("words"))
        .withColumn("present", F.when(gate, F.filter(F.lit(keywords), lambda k: F.contains(F.col("words"), k))))
        .withColumn("rules", F.when(F.col("present").isNotNull(), _literal(rules())))
        .withColumn("hits", F.when(F.col("present").isNotNull(), F.expr(HITS)))
        .withColumn("hits", F.expr(IN_ORDER))
        .select("row.*", n_words.cast("long").alias("n_words"), F.coalesce(F.expr(KEPT), none).alias("licenses"))
    )
