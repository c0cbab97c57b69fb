"""The license scan against a plain search, on small texts made up for the test."""

from __future__ import annotations

import re

from mercato.llm import queries
from mercato.llm.license_rules import FAMILY, HINT, NAMES, VERSION, all_rules
from mercato.llm.licenses import license_mentions, outermost

TEXTS = [
    "Released under the MIT License. mit license, MIT-license!",
    "GNU General Public License, version 3 and the gnu lesser general public license v2.1",
    "Licensed under the Apache License, Version 2.0; see apache.org/licenses/LICENSE-2.0",
    "CC BY 4.0, CC-BY-SA 3.0, cc\n\nby, ccby, cc bye, xcc by",
    "Permission is hereby granted, free of charge, to any person obtaining a copy",
    "emitted licenses of the committee by the river", "Über MIT License ÄMIT license", "", None, "cc", "by",
    "word " * 30000 + "cc by " * 3000, "SPDX-License-Identifier: GPL-2.0-or-later",
]


def places(text: str | None, phrase: str) -> list[int]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
    wanted = phrase.split()
    return [i for i in range(len(words)) if words[i:i + len(wanted)] == wanted]


def documents(spark, folder, texts):
    rows = [(i, text, "en", "a", 1, "clash") for i, text in enumerate(texts)] + [(0, text, "en", "a", 1, "clash") for text in texts[:1]]
    schema = "doc_id long, text string, lang string, source string, n_chars long, found string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_report_lists_every_place_of_the_names(spark, tmp_path):
    rows = queries.license_report(spark, documents(spark, tmp_path, TEXTS)).collect()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        found = {label: places(TEXTS[row.doc_id], phrase) for phrase, label in NAMES.items()}
        starts = sorted(start for at in found.values() for start in at)
        assert (row.n_base, row.first_word, row.last_word) == (len(starts), *((starts[0], starts[-1]) if starts else (None, None)))
        assert row.base_labels == ",".join(sorted(label for label, at in found.items() if at))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", "x", TEXTS[row.doc_id] or "")))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1
    labels = {row.doc_id: row.labels for row in rows}
    assert labels[1] == "gpl,gpl-3.0,lgpl-2.1" and "apache-2.0" in labels[2] and labels[12] == "gpl-2.0"
    assert "cc-by-sa-3.0" in labels[3] and labels[4] == "mit-text" and labels[5] == ""


def test_empty_table(spark, tmp_path):
    assert queries.license_report(spark, documents(spark, tmp_path, [])).count() == 0


def test_other_names(spark):
    docs = spark.createDataFrame([(1, "la la la land")], "doc_id long, text string")
    found = license_mentions(docs, {"la la": "song"}).first().found
    assert [(f.start, f.end) for f in found] == [(0, 2), (1, 3)]


def test_matches_inside_others():
    wide, same, inner, other = (0, 9, VERSION, "a"), (0, 9, VERSION, "b"), (2, 5, FAMILY, "c"), (8, 12, HINT, "d")
    assert outermost([inner, other, same, wide, wide]) == [wide, same, other]
    assert outermost([(0, 9, HINT, "long"), (2, 5, FAMILY, "sure")]) == [(0, 9, HINT, "long"), (2, 5, FAMILY, "sure")]


def test_rules_are_gated_by_words_of_their_matches():
    rules = all_rules()
    assert len(rules) > 300 and all(rule.required for rule in rules)
    assert all("|" not in re.sub(r"\([^()]*\)", "", re.sub(r"\([^()]*\)", "", rule.pattern)) for rule in rules)
