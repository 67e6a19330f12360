"""Licence notices in texts, by a positional index of the rarest words of known notices.

The index holds, for the highest-IDF words of each notice, the word's position in it. A file's
occurrences of those words vote for where a notice would begin; enough votes for one place make it
a candidate, and the notice's mandatory phrases must stand there. Everything here is DataFrame
expressions over one row at a time.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What stands between words: ASCII characters that are neither letters nor digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Published licence notices: label, words, and phrases that must be there.
NOTICES = (
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version", ("free software foundation", "redistribute it")),
    ("gpl-work", "this work is licensed under the gnu general public license version", ("gnu general public license",)),
    ("lgpl-notice", "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", ("lesser general public license",)),
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license version 2 0",)),
    ("apache-notice", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", ("in compliance with the license",)),
    ("mit-grant", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction", ("permission is hereby granted", "without restriction")),
    ("mit-release", "released under the mit license", ("mit license",)),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc-attribution", "this work is licensed under a creative commons attribution 4 0 international license", ("creative commons attribution",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ("source and binary forms", "conditions are met")),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license",)),
)
#: Indexed words of each notice, and the share of them that must agree on a place.
RARE_WORDS, AGREEMENT = 6, 0.6

POSTING = "array<struct<word: string, notice: int, at: int, need: int, words: int>>"


def postings() -> list[dict]:
    """The index: every occurrence of each notice's rarest words (ties: the word that comes first)."""
    spread = Counter(w for _, text, _ in NOTICES for w in set(text.split()))
    out = []
    for n, (_, text, _) in enumerate(NOTICES):
        words = text.split()
        rare = set(sorted(dict.fromkeys(words), key=lambda w: (-math.log(len(NOTICES) / spread[w]), words.index(w)))[:RARE_WORDS])
        at = [i for i, w in enumerate(words) if w in rare]
        need = max(2, math.ceil(AGREEMENT * len(at)))
        out += [{"word": words[i], "notice": n, "at": i, "need": min(need, len(at)), "words": len(at)} for i in at]
    return out


def _here(words: Column, start: Column, phrase: str) -> Column:
    """Whether a phrase's words stand one after the other from `start` (counted from 0)."""
    return F.lower(F.array_join(F.slice(words, start + 1, F.lit(len(phrase.split()))), " ")) == phrase


def _may_hold(text: Column) -> Column:
    """Whether the longest word of any phrase occurs at all; without one, nothing can be found."""
    needed = {max(phrase.split(), key=len) for phrase in [*PHRASES, *(phrases[0] for _, _, phrases in NOTICES)]}
    lower = F.lower(text)
    return reduce(or_, (lower.contains(word) for word in sorted(needed)))


def _places(phrase: str, label: str) -> Column:
    """Every (start, label) where the phrase stands."""
    starts = F.filter("hits", lambda h: (h["word"] == phrase.split()[0]) & _here(F.col("words"), h["at"], phrase))
    return F.transform(starts, lambda h: F.struct(h["at"].alias("start"), F.lit(label).alias("label")))


def find_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, places and notices for every row of `docs`.

    places: an array of (start, label) for every phrase of PHRASES, start counting words from 0.
    notices: an array of (start, label, share) for every notice found, share being the part of its
    indexed words that agree; a negative start means that the text begins within the notice.

    Reads doc_id and text only. Null texts count as empty; repeated rows and null ids keep their
    rows; an empty table gives an empty result.
    """
    index = postings()
    known = F.from_json(F.lit(json.dumps(index)), POSTING)
    vocabulary = sorted({p["word"] for p in index} | {p.split()[0] for p in PHRASES})
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", F.array_remove(F.split(text, BETWEEN), "").alias("words"), _may_hold(text).alias("hopeful"))
    hits = F.filter(
        F.transform("words", lambda w, i: F.when(F.lower(w).isin(vocabulary), F.struct(i.alias("at"), F.lower(w).alias("word")))),
        lambda h: h.isNotNull(),
    )
    none = F.expr("cast(array() as array<struct<at: int, word: string>>)")
    hit = split.select("doc_id", "words", F.when(F.col("hopeful"), hits).otherwise(none).alias("hits"))
    places = F.flatten(F.array(*(_places(phrase, label) for phrase, label in PHRASES.items())))
    votes = F.array_sort(
        F.flatten(
            F.transform(
                "hits",
                lambda h: F.transform(
                    F.filter(known, lambda p: p["word"] == h["word"]),
                    lambda p: F.struct(p["notice"].alias("notice"), (h["at"] - p["at"]).alias("start"), p["need"].alias("need"), p["words"].alias("words")),
                ),
            )
        )
    )
    voted = hit.select("doc_id", "words", places.alias("places"), F.when(F.size("hits") > 1, votes).otherwise(F.expr("cast(array() as array<struct<notice: int, start: int, need: int, words: int>>)")).alias("votes"))
    # In sorted votes, a place has enough of them if the same vote stands `need` - 1 further on.
    agreed = F.array_distinct(F.filter("votes", lambda v, i: F.get(F.col("votes"), i + v["need"] - 1) == v))
    stretch = lambda v: F.lower(F.array_join(F.slice("words", F.greatest(v["start"], F.lit(0)) + 1, F.get(F.array(*(F.lit(len(t.split())) for _, t, _ in NOTICES)), v["notice"])), " "))
    required = lambda v: F.get(F.array(*(F.array(*map(F.lit, phrases)) for _, _, phrases in NOTICES)), v["notice"])
    sure = F.filter(agreed, lambda v: F.forall(required(v), lambda phrase: stretch(v).contains(phrase)))
    labels = F.array(*(F.lit(name) for name, _, _ in NOTICES))
    notices = F.transform(
        sure,
        lambda v: F.struct(v["start"].alias("start"), F.get(labels, v["notice"]).alias("label"), (F.size(F.filter("votes", lambda x: x == v)) / v["words"]).alias("share")),
    )
    return voted.select("doc_id", F.size("words").cast("long").alias("n_words"), "places", notices.alias("notices"))


def license_summary(docs: DataFrame) -> DataFrame:
    """Licences of every document: words, places of licence phrases, labels and a score.

    Columns: doc_id; n_words; n_base, the number of phrase places; first_word and last_word, their
    smallest and largest start; base_labels and labels, sorted and joined by commas, without and
    with the notices; score, 1 for a phrase and else the best agreement of a notice.
    """
    starts = F.transform("places", lambda p: p["start"].cast("long"))
    names = lambda *columns: F.array_join(F.array_sort(F.array_distinct(F.concat(*(F.transform(c, lambda x: x["label"]) for c in columns)))), ",")
    return find_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        names("places").alias("base_labels"),
        names("places", "notices").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce(F.array_max(F.transform("notices", lambda n: F.least(n["share"], F.lit(1.0)))), F.lit(0.0))).alias("score"),
    )
