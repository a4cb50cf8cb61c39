"""Licence notices in texts, by an exact containment join with notice templates.

A text is cut into half-overlapping blocks of words, two to four times as long as the
templates that they are compared with. A block bears a template's label if it holds at least
MIN_CONTAINMENT of the template's distinct words. Words are ordered by how often the corpus
holds them, rarest first, and templates and blocks meet on the first words of that order
only: sets that share enough words must share one of their rarest. A pair is then dropped if
the block, or what comes after the shared word in either set, is too small, and the rest is
counted.

Only blocks around a rare template word are made, from the template words in them, so texts
are never shuffled. Exact phrases are found in the same way: at the places of their rarest word.
"""

from __future__ import annotations

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.tables import stored

MIN_CONTAINMENT = 0.9
#: Wherever the words of a phrase stand one after the other, its label holds.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Words that publishers ask for in notices of their licences, with the label of each.
NOTICES = (
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("epl-2.0", "This program is made available under the terms of the Eclipse Public License 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("cc-by-sa", "licensed under CC BY-SA"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike License"),
    ("cc-by-nc", "licensed under CC BY-NC"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "licensed under CC BY-ND"),
    ("cc-by-nd", "licensed under a Creative Commons Attribution-NoDerivatives License"),
)
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Runs of digits, letters and characters beyond ASCII; A-Z count as a-z."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _rarest_first(words: DataFrame, known: Sequence[str]) -> list[str]:
    """The known words by their number in the whole corpus; one row for each comes to the driver."""
    # The outer form, since explode() adds a filter on the size that would cut every text twice.
    counts = words.select(F.explode_outer("words").alias("word")).where(F.col("word").isin(*known)).groupBy("word").count()
    found = {r["word"]: r["count"] for r in counts.collect()}
    return sorted(known, key=lambda w: (found.get(w, 0), w))


def _phrase_places(phrase: list[str], label: str, rarest: str) -> Column:
    """Places of a phrase, from `spots`, the places of rare words in `words`."""
    at = phrase.index(rarest)

    def stands(i: Column) -> Column:
        same = F.lit(True)
        for k, word in enumerate(phrase):
            same = same & F.coalesce(F.get("words", i + (k - at)) == word, F.lit(False))
        return same

    return F.transform(F.filter("spots", stands), lambda i: F.struct((i - at).alias("word"), F.lit(label).alias("label")))


def scan_licenses(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: Mapping[str, str] = PHRASES,
    notices: Sequence[tuple[str, str]] = NOTICES, containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """(`doc_id`, n_words, places, notices), one row for each row of `docs`.

    places: where a phrase begins, as array<struct<word, label>>, words counted from 0.
    notices: the labels of templates that a block of the text holds, with the largest share of
    a template's words found, as array<struct<label, containment>>.

    Defined results for odd input: null and empty texts have no words, places or notices;
    repeated rows are judged one by one, also if they share an id; a null id is kept; an empty
    table gives no rows; other columns play no part.
    """
    spark = docs.sparkSession
    word_list = lambda t: spark.range(1).select(_words(F.lit(t))).first()[0]
    templates = [(label, word_list(t)) for label, t in notices]
    exact = [(word_list(p), label) for p, label in phrases.items()]
    words = docs.select(F.col(doc_id).alias("doc"), F.xxhash64(text).alias("hash"), _words(F.col(text)).alias("words"))
    known = _rarest_first(words, sorted({w for _, t in templates for w in t} | {w for p, _ in exact for w in p}))
    rank = {w: i for i, w in enumerate(known)}

    # A row for each of the rarest words of each template, one of which a block must hold.
    index = []
    for label, t in templates:
        ordered, half = sorted(set(t), key=rank.get), 1 << (len(t) - 1).bit_length()
        need = math.ceil(containment * len(ordered))
        index += [(word, half, label, ordered, need, at) for at, word in enumerate(ordered[: len(ordered) - need + 1])]
    exact = [(p, label, min(p, key=rank.get)) for p, label in exact]

    rare = {row[0] for row in index} | {word for _, _, word in exact}
    spots = F.array_compact(F.transform("words", lambda w, i: F.when(w.isin(*rare), i)))
    places = F.flatten(F.array(*(_phrase_places(*p) for p in exact)))

    def blocks(half: int) -> Column:
        """Known words, rarest first, of the blocks of 2 * half words around `spots`."""
        part = lambda i: (i / half).cast("int")
        starts = F.array_distinct(F.flatten(F.transform("spots", lambda i: F.array(part(i), F.greatest(F.lit(0), part(i) - 1)))))
        words_at = lambda n: F.array_intersect(_strings(known), F.slice("words", n * half + 1, 2 * half))
        return F.transform(starts, lambda n: F.struct(F.lit(half).alias("half"), words_at(n).alias("words")))

    facts = stored(
        words.withColumn("spots", spots).select(
            "doc", "hash", F.size("words").cast("long").alias("n_words"), F.array_sort(places).alias("places"),
            F.array_distinct(F.flatten(F.array(*map(blocks, sorted({r[1] for r in index}))))).alias("blocks")),
        "license-blocks")

    wanted = F.broadcast(spark.createDataFrame(
        index, "word string, half int, label string, wanted array<string>, need int, at int"))
    block_words = facts.select("doc", "hash", F.inline("blocks").alias("half", "block")).select(
        "doc", "hash", "half", "block", F.posexplode("block").alias("pos", "word"))
    # What two sets can share at most if this is the first word that they share.
    after = 1 + F.least(F.size("wanted") - 1 - F.col("at"), F.size("block") - 1 - F.col("pos"))
    shared = F.size(F.array_intersect("wanted", "block"))
    held = (
        block_words.join(wanted, ["word", "half"])
        .where((F.size("block") >= F.col("need")) & (after >= F.col("need")) & (shared >= F.col("need")))
        .groupBy("doc", "hash", "label").agg(F.max(shared / F.size("wanted")).alias("containment"))
        .groupBy("doc", "hash").agg(F.sort_array(F.collect_list(F.struct("label", "containment"))).alias("notices"))
        .select(F.col("doc").alias("held_doc"), F.col("hash").alias("held_hash"), "notices"))
    none = F.array().cast("array<struct<label:string,containment:double>>")
    return facts.join(held, F.col("doc").eqNullSafe(F.col("held_doc")) & (F.col("hash") == F.col("held_hash")), "left").select(
        F.col("doc").alias(doc_id), "n_words", "places", F.coalesce("notices", none).alias("notices"))
