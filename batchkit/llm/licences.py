"""Licence notices in texts, found through a positional index of rare words.

Each notice template has a mandatory key phrase. Of the words of that phrase,
the one that the fewest documents contain is the template's anchor. Where an
anchor stands in a text, its place in the template tells where the template
would begin. The phrase is then verified word by word at that offset, and the
score is the share of the template's words that stand in their places.

Everything here is a column expression. Texts are cut into words once, and of
those only the words of templates are kept, each at its place. An anchor looks at
the places around it alone, so the work grows with the length of a text.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchkit.llm.tables import written
from batchkit.tables import read_table

#: Label, notice in lower case without marks, and its mandatory key phrase.
NOTICES = [
    ("cc-by", "cc by", "cc by"),
    ("gpl", "general public license", "general public license"),
    ("reserved", "all rights reserved", "all rights reserved"),
    ("apache", "licensed under the apache license version 2 0", "apache license"),
    ("artistic", "under the terms of the artistic license", "artistic license"),
    ("boost", "distributed under the boost software license version 1 0", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "source and binary forms"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
     "creative commons attribution noncommercial"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
     "creative commons attribution sharealike"),
    ("cc0", "creative commons cc0 1 0 universal", "cc0 1 0"),
    ("eclipse", "made available under the terms of the eclipse public license", "eclipse public license"),
    ("gnu-agpl", "under the terms of the gnu affero general public license", "affero general public license"),
    ("gnu-gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    ("gnu-lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
     "for any purpose with or without fee"),
    ("mit", "released under the mit license", "mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free of charge"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
]
#: Label and words with which its SPDX identifiers begin.
IDENTIFIERS = [
    ("apache", "apache"), ("artistic", "artistic"), ("boost", "bsl"), ("bsd", "bsd"), ("cc-by-nc", "cc by nc"), ("cc-by-sa", "cc by sa"),
    ("cc0", "cc0"), ("eclipse", "epl"), ("gnu-agpl", "agpl"), ("gnu-gpl", "gpl"), ("gnu-lgpl", "lgpl"), ("isc", "isc"), ("mit", "mit"),
    ("mpl", "mpl"), ("unlicense", "unlicense"),
]
_TAG = "spdx license identifier"
TEMPLATES = NOTICES + [(label, f"{_TAG} {begin}", f"{_TAG} {begin}") for label, begin in IDENTIFIERS]
#: Labels of the phrases whose places are counted.
BASE_LABELS = ("cc-by", "gpl", "reserved")

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_VOCABULARY = sorted({word for _, notice, _ in TEMPLATES for word in notice.split()})


def notice_words(text: Column) -> tuple[Column, Column]:
    """Number of words of a text, and its words with null for those that no template has."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))
    return F.size(words).cast("long"), F.transform(words, lambda word: F.when(word.isin(_VOCABULARY), word))


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices in ``docs(doc_id, text)``, a row for each row of ``docs``.

    Returns ``(doc_id, n_words, notices)``; ``notices`` is an array of
    ``(label, first_word, n_words, score)``: where the key phrase stands,
    counted in words from 0, and the share of the template around it. Words are
    runs of digits, letters and characters outside ASCII; ASCII letters count
    in lower case. A null or empty text has no words and no notices.
    """
    n_words, words = notice_words(F.col("text"))
    index = written(docs.select("doc_id", F.struct(n_words.alias("n_words"), words.alias("words")).alias("found"))
                    .select("doc_id", "found.*"), "licence-words")
    total = index.count()
    # One row for each word of the templates.
    with_word = {r.word: r["count"] for r in index.select(F.explode(F.array_distinct("words")).alias("word"))
                 .where("word IS NOT NULL").groupBy("word").count().collect()}
    rarity = {word: math.log((total + 1) / (with_word.get(word, 0) + 1)) for word in _VOCABULARY}
    return index.select("doc_id", "n_words", _matches(rarity).alias("notices"))


def _matches(rarity: dict[str, float]) -> Column:
    """The notices around the anchors in ``words``."""
    postings: dict[str, list[Column]] = {}
    for label, notice, key in TEMPLATES:
        notice, key = notice.split(), key.split()
        anchor = max(range(len(key)), key=lambda i: (rarity[key[i]], -i))
        start = next(i for i in range(len(notice)) if notice[i:i + len(key)] == key)
        postings.setdefault(key[anchor], []).append(F.struct(
            F.lit(label).alias("label"), F.lit(anchor).alias("anchor"), F.lit(start).alias("start"),
            F.array(*map(F.lit, key)).alias("key"), F.array(*map(F.lit, notice)).alias("notice")))
    templates = F.create_map(*(c for word, of_word in postings.items() for c in (F.lit(word), F.array(*of_word))))
    in_place = lambda phrase, first: F.transform(phrase, lambda word, i: F.get("words", first + i).eqNullSafe(word))
    anchors = F.array_compact(F.transform("words", lambda word, i: F.when(
        word.isin(list(postings)), F.struct(i.alias("at"), word.alias("word")))))
    # Where each template of an anchor would have its key phrase.
    places = F.flatten(F.transform(anchors, lambda a: F.transform(
        F.element_at(templates, a["word"]), lambda t: F.struct((a["at"] - t["anchor"]).alias("first"), t.alias("template")))))
    verified = F.filter(places, lambda p: F.forall(in_place(p["template"]["key"], p["first"]), lambda same: same))
    share = lambda p: F.size(F.filter(in_place(p["template"]["notice"], p["first"] - p["template"]["start"]), lambda same: same)) / F.size(
        p["template"]["notice"])
    return F.transform(verified, lambda p: F.struct(
        p["template"]["label"].alias("label"), p["first"].cast("long").alias("first_word"),
        F.size(p["template"]["key"]).alias("n_words"), share(p).alias("score")))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in each of ``documents``."""
    found = find_notices(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("notices", lambda n: n["label"].isin(*BASE_LABELS))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    starts = F.transform(base, lambda n: n["first_word"])
    score = F.coalesce(F.array_max(F.transform("notices", lambda n: n["score"])), F.lit(0.0))
    return found.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
                        labels(F.col("notices")).alias("labels"), score.alias("score"))
