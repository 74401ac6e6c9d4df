"""Licence notices in texts: fixed phrases, and an exact set-similarity join with templates.

A text contains a template when a run of its consecutive words, STRETCH times as long as the template
and across line breaks, has at least CONTAINMENT of the template's distinct words and all of those
that tell licences apart; words that belong to a related licence end the run.  All words of the templates are ordered by how often the corpus has them.
A text that contains a template must have its rarest telling word or, if it has none, one of its few
rarest words (the prefix), and enough of its words in all, which is at least as strict as a bound
from the place of the first common word; only runs of such texts are compared.
The templates are a short fixed list, so they go to the texts and no text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import deque

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField

from tidepool.llm.common import map_texts, table

CONTAINMENT = 0.8
# Words of a compared run for each word of the template: notices have words added, such as "the terms of".
STRETCH = 1.5
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Common licence notices, with the label that each stands for.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("boost", "Boost Software License, Version 1.0"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("cc-by", "Creative Commons Attribution 4.0 International"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0"),
    ("cc-by-nc-sa", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("cddl", "The contents of this file are subject to the terms of the Common Development and Distribution License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("agpl", "SPDX-License-Identifier: AGPL"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("boost", "SPDX-License-Identifier: BSL"),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cddl", "SPDX-License-Identifier: CDDL"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    ("isc", "SPDX-License-Identifier: ISC"),
    ("lgpl", "SPDX-License-Identifier: LGPL"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl-2.0", "SPDX-License-Identifier: MPL-2.0"),
)
# Words that tell one licence from another; a notice must have those of its template.
TELLING = frozenset(b"""2 affero agpl apache attribution boost bsd bsl cddl development fee gnu gpl isc lesser lgpl mit mozilla mpl nc
    noncommercial organization sa sharealike spdx""".split())
# Words that a notice of these licences never has within it, as they make it one of another licence.
FOREIGN = {
    "cc-by": frozenset((b"nc", b"nd", b"noderivatives", b"noncommercial", b"sa", b"sharealike")),
    "cc-by-nc": frozenset((b"nd", b"noderivatives", b"sa", b"sharealike")),
    "cc-by-sa": frozenset((b"nc", b"noncommercial")),
    "gpl": frozenset((b"affero", b"lesser", b"library")),
    "mit": frozenset((b"organization",)),
}
# Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
PLAIN = bytes(i if i > 127 else ord(chr(i).lower()) if chr(i).isalnum() else 32 for i in range(256))


def plain_words(text: bytes) -> list[bytes]:
    return text.translate(PLAIN).split()


def word_ranks(docs: DataFrame, words: set[str], text_col: str = "text") -> dict[bytes, int]:
    """Place of each of ``words`` from rarest to most frequent in all texts; only counts come back."""
    split = F.split(F.lower(F.col(text_col)), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    used = docs.select(F.explode(F.filter(split, lambda w: w.isin(sorted(words)))).alias("word"))
    counts = {r["word"]: r["count"] for r in used.groupBy("word").count().collect()}
    return {w.encode(): i for i, w in enumerate(sorted(words, key=lambda w: (counts.get(w, 0), w)))}


def most_in_run(words: list[bytes], template: frozenset[bytes], telling: frozenset[bytes], foreign: frozenset[bytes], length: int) -> int:
    """Most distinct words of ``template`` in ``length`` consecutive words that have all of ``telling`` and none of ``foreign``."""
    most, inside, counts = 0, deque(), {}
    for place, word in enumerate(words):
        if word in foreign:
            inside.clear()
            counts.clear()
        elif word in template:
            inside.append((place, word))
            counts[word] = counts.get(word, 0) + 1
            while inside[0][0] <= place - length:
                _, gone = inside.popleft()
                counts[gone] -= 1
                if not counts[gone]:
                    del counts[gone]
            if len(counts) > most and telling <= counts.keys():
                most = len(counts)
    return most


class TemplateIndex:
    """Finds all templates that a text contains, for one word order and containment."""

    def __init__(self, templates: list[tuple[str, list[bytes]]], ranks: dict[bytes, int], containment: float):
        self.ranks, self.by_word = ranks, {}
        for label, words in templates:
            distinct = frozenset(words)
            need = math.ceil(containment * len(distinct) - 1e-9)
            telling = distinct & TELLING
            ordered = sorted(telling or distinct, key=ranks.__getitem__)
            entry = (label, distinct, telling, FOREIGN.get(label, frozenset()), need, math.ceil(STRETCH * len(words)))
            for word in ordered[:1 if telling else len(distinct) - need + 1]:
                self.by_word.setdefault(word, []).append(entry)

    def matches(self, words: list[bytes]) -> dict[str, float]:
        """Label and containment of every template that ``words`` contains."""
        found: dict[str, float] = {}
        present = self.ranks.keys() & words
        for label, template, telling, foreign, need, length in {x for word in present for x in self.by_word.get(word, ())}:
            if len(template & present) >= need and telling <= present:
                common = most_in_run(words, template, telling, foreign, length)
                if common >= need:
                    found[label] = max(found.get(label, 0.0), common / len(template))
        return found


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, containment: float = CONTAINMENT,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences that each whole text names or quotes.

    ``places`` are the word positions (from 0) of all phrases, ``base_labels`` their labels,
    ``labels`` those of the templates too, and ``score`` the largest containment found, 1 for a phrase.
    Null and empty texts have none.
    """
    notices = [(label, plain_words(text.encode())) for label, text in templates]
    ranks = word_ranks(docs, {w.decode() for _, words in notices for w in words}, text_col)

    def start():
        index = TemplateIndex(notices, ranks, containment)
        rare = set(index.by_word)
        phrases = [(label, phrase.split()[0].encode(), re.compile(rb"(?<![^ ])" + b" +".join(phrase.encode().split()) + rb"(?![^ ])")) for phrase, label in PHRASES.items()]

        def scan(text: str) -> tuple:
            plain = text.encode().translate(PLAIN)
            words = plain.split()
            places, base = [], set()
            scores = {} if rare.isdisjoint(words) else index.matches(words)
            for label, first, pattern in phrases:
                if first in plain:
                    at = place = 0
                    for m in pattern.finditer(plain):
                        place += len(plain[at:m.start()].split())
                        at = m.start()
                        places.append(place)
                        base.add(label)
            score = 1.0 if base else max(scores.values(), default=0.0)
            return len(words), sorted(places), sorted(base), sorted(base | scores.keys()), score

        return scan

    return map_texts(docs, start, [
        StructField("n_words", LongType()), StructField("places", ArrayType(LongType())),
        StructField("base_labels", ArrayType(StringType())), StructField("labels", ArrayType(StringType())),
        StructField("score", DoubleType())], id_col, text_col)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document, with the first and last place of a licence phrase."""
    return find_licenses(table(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
