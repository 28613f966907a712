"""License rules on made-up statements, and plain phrases against a search in Python."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from moodflow.llm.jobs import license_statements
from moodflow.llm.licenses import PHRASES, find_licenses


def test_the_wider_statement_stays(spark):
    texts = [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the MIT License. CC-BY-NC, cc by nc cc by nc",
        "SPDX-License-Identifier: BSD-3-Clause",
        "é license? none", "", None, "cc by", "Licensed under CC BY-NC 4.0. " * 500,
    ]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n_words int")
    got = find_licenses(docs).collect()
    assert [[(h.start, h.stop, h.label) for h in r.licenses] for r in got[:3]] == [
        [(0, 12, "gpl-3")],
        [(0, 5, "mit"), (1, 5, "mit"), (4, 8, "cc-by-nc"), (5, 8, "cc-by-nc"), (8, 11, "cc-by-nc"), (11, 14, "cc-by-nc")],
        [(0, 6, "bsd-3")],
    ]
    assert [r.n_words for r in got] == [12, 14, 6, 3, 0, 0, 2, 3500]
    assert [len(r.licenses) for r in got[3:7]] == [0] * 4 and len(got[7].licenses) == 1000
    assert find_licenses(docs.limit(0)).collect() == []


def test_each_statement_form_alone(spark):
    # Made-up statements, each the only one in its text.
    texts = {
        "SPDX-License-Identifier: ISC": "isc", "The code is released under GPL v3.": "gpl-3", "These files, licensed under MPL 2.0": "mpl-2",
        "released under the GPL v3": "gpl-3", "distributed under GPL version 2": "gpl-2", "available under the terms of the MPL 2.0": "mpl-2",
        "published under CC0": "cc0", "subject to EPL 2.0": "epl-2", "Licence: CC0": "cc0", "the ISC licence": "isc",
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: [h.label for h in r.licenses] for r in got} == {t: [label] for t, label in texts.items()}


def test_license_texts_notices_and_choices(spark):
    # Openings of license texts and usual notices, and made-up statements.
    texts = {
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal": "mit",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:": "bsd",
        "Neither the name of the Example Institute nor the names of its contributors may be used to endorse or promote products derived from this software": "bsd-3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or": "gpl-3",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that": "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "0bsd",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
        "see https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "licensed under the GPL": "gpl", "Licensed under MIT or Apache-2.0": "apache-2,mit", "under the terms of the BSD license": "bsd",
        "We redistribute surplus food, and permission is hereby granted to enter.": "", "The artist took an exam at MIT under supervision.": "",
    }
    got = find_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.text: ",".join(sorted({h.label for h in r.licenses})) for r in got} == texts


def test_columns_named_like_inner_ones_come_back(spark):
    row = {"text": "the ISC licence", "words": 1, "rules": "a", "hits": None, "present": 2.5, "row": "b", "_words": "c"}
    docs = spark.createDataFrame([tuple(row.values())], "text string, words int, rules string, hits string, present double, row string, _words string")
    got = find_licenses(docs).first().asDict()
    assert {k: got[k] for k in row} == row and len(got["licenses"]) == 1


def test_phrases_in_all_documents(spark, medium_tables):
    got = {r.doc_id: r for r in license_statements(spark, medium_tables).collect()}
    docs = spark.read.parquet(f"{medium_tables}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = 0
    for r in docs.collect():
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), r.text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = {(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + p.count(" ") + 1] == p.split()}
        starts = sorted(i for i, _ in places)
        own = got[r.doc_id]
        assert (own.n_words, own.n_base) == (len(words), len(starts))
        assert (own.first_word, own.last_word) == ((starts[0], starts[-1]) if starts else (None, None))
        assert own.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(own.base_labels.split(",")) <= set(own.labels.split(",")) or not starts
        found += len(starts)
    assert found
