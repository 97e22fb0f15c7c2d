from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest

from batchkit.llm.licences import document_licences, find_notices
from batchkit.llm.quality import STATISTICS, document_quality, keep_good, learn_quality, text_statistics, tree_rules
from tests.conftest import tables

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def base_places(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_licences_of_the_documents_table(spark):
    base = tables("sf0.01")
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    got = document_licences(spark, base).collect()
    assert len(got) == len(texts)
    for row in got:
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == base_places(texts[row.doc_id])
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_notices_in_odd_texts(spark):
    texts = ["CC-BY cc BY by cc by", "Released under the MIT License.", None, "", "x " * 5000 + "All rights reserved", "all rights\n\nreserved all RIGHTS",
             "Copyright. Licensed under the Apache License, Version 2.0.", "Kc by workcc by"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r.doc_id: r for r in find_notices(docs).collect()}
    assert [len(got[i].notices) for i in range(8)] == [3, 1, 0, 0, 1, 1, 1, 0]
    assert (got[1].notices[0].label, got[1].notices[0].first_word, got[1].notices[0].score) == ("mit", 3, 1.0)
    assert got[4].notices[0].first_word == 5000
    assert find_notices(docs.limit(0)).collect() == []


def test_notices_of_common_licences(spark):
    texts = {"// SPDX-License-Identifier: Apache-2.0": "apache", "# SPDX-License-Identifier: LGPL-2.1-or-later": "gnu-lgpl",
             "under the GNU Affero General Public License": "gnu-agpl,gpl", "Eclipse Public License v2": "eclipse",
             "CC0 1.0 Universal": "cc0", "for any purpose with or without fee is hereby granted": "isc",
             "SPDX-License-Identifier: CC-BY-SA-4.0": "cc-by,cc-by-sa", "an SPDX license identifier": "", "license MIT": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: ",".join(sorted({n.label for n in r.notices})) for r in find_notices(docs).collect()}
    assert list(map(got.get, range(len(texts)))) == list(texts.values())


def test_notices_all_over_a_very_long_text(spark):
    docs = spark.createDataFrame([(1, "x all rights reserved cc by the " * 60_000)], "doc_id long, text string")
    notices = find_notices(docs).first().notices
    assert sorted((n.first_word, n.label) for n in notices) == [
        (7 * i + at, label) for i in range(60_000) for at, label in ((1, "reserved"), (4, "cc-by"))]


def test_statistics_by_hand():
    names = list(STATISTICS)
    rows = text_statistics(pa.array(["The cat the CAT!\nthe the end", None, "a#b 12"]))
    first = dict(zip(names, rows[0]))
    assert first["log_words"] == pytest.approx(np.log(8))
    assert first["capitals"] == pytest.approx(4 / 21)
    assert first["repeats"] == pytest.approx(1 / 7)
    assert first["top"] == pytest.approx(4 / 7)
    assert first["distinct"] == pytest.approx(4 / 7)
    assert first["short"] == pytest.approx(6 / 7)
    assert first["line_words"] == pytest.approx(3.5)
    assert first["word_bytes"] == pytest.approx(22 / 7)
    assert not rows[1].any()
    assert rows[2][names.index("rare_marks")] == pytest.approx(1 / 6) and rows[2][names.index("digits")] == pytest.approx(2 / 6)


def test_rules_of_a_described_tree():
    text = """RandomForestClassificationModel: numTrees=1
  Tree 0 (weight 1.0):
    If (feature 0 <= 0.5)
     If (feature 1 <= 2.0)
      Predict: 0.0
     Else (feature 1 > 2.0)
      Predict: 1.0
    Else (feature 0 > 0.5)
     Predict: 1.0"""
    assert tree_rules(text, ["a", "b"]) == [(("a", False, 0.5),), (("a", False, 0.5), ("b", False, 2.0)),
                                            (("a", False, 0.5), ("b", True, 2.0)), (("a", True, 0.5),)]


def test_quality_of_held_out_documents(spark):
    base = tables("sf0.1")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    got = document_quality(spark, base).collect()
    held = [r for r in got if r.held_out and r.doc_id in labels]
    good = [r.score for r in held if labels[r.doc_id] == 1]
    bad = [r.score for r in held if labels[r.doc_id] == 0]
    pairs = np.array(good)[:, None] - np.array(bad)[None, :]
    assert ((pairs > 0) + 0.5 * (pairs == 0)).mean() > 0.9
    assert np.mean(np.array(good) >= 0.3) > 0.97
    assert np.mean(np.array(bad) < 0.3) > 0.6
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in got)


def test_quality_without_labels_and_with_one_kind(spark):
    docs = spark.createDataFrame([(1, "good text", 5), (2, None, 6), (None, "", 7)], "doc_id long, text string, statistics int")
    labels = spark.createDataFrame([(1, 1), (9, 0), (None, 0)], "doc_id long, quality int")
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 3
    assert keep_good(docs, labels.limit(0)).count() == 3
    assert keep_good(docs.limit(0), labels).count() == 0
    assert learn_quality(spark.createDataFrame([], "label double")).constant == 0
