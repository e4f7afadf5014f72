"""Find license notices by exact set-similarity join with notice templates.

A text block is a line, or a run of words across lines and paragraphs, so that wrapped notices
are found too.  A run is as long as the template's text, and longer by the share that
``CONTAINMENT`` allows; every run of the text counts, wherever it starts.  A block meets a
template when it holds at least ``CONTAINMENT`` of the template's distinct words.

Words of templates are put in one global order, rarest in the corpus first.  A block that meets
a template must hold one of the template's first few words in that order (prefix filter), have
enough words (length filter), and leave enough words after the first shared one on both sides
(positional filter); only such candidates are counted in full.  Runs are formed only round
places of those first words, where enough other words of the template stand near.  Templates
have a fixed size, whatever the corpus.

Beside the join, places where a license is named are listed.  Words here are runs of letters,
digits and non-ASCII characters, A-Z in lower case.  A null text has no words.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ghgframe.llm.texts import KEY, LOWER, UPPER, let, row_key, text_of
from ghgframe.session import saved

CONTAINMENT = 0.9
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a license, and its label.
PHRASES = {("mit", "license"): "mit", ("apache", "license"): "apache",
           ("general", "public", "license"): "gpl"}
#: Standard sentences of license notices, and the label of the license.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of "
            "this software and associated documentation files, to deal in the Software without "
            "restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed "
               "under the License is distributed on an AS IS BASIS"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, "
            "are permitted provided that the following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of "
            "conditions and the following disclaimer"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def template_words(text: str) -> list[str]:
    return sorted({w for w in re.split(BREAKS, text.lower()) if w})


def needed_words(n_words: int) -> int:
    return math.ceil(CONTAINMENT * n_words - 1e-9)


def run_words(text: str) -> int:
    """Length of the runs of words that are compared with a template."""
    return int(len([w for w in re.split(BREAKS, text) if w]) / CONTAINMENT + 1e-9)


def _literal(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _named_places(found: Column) -> Column:
    """Start and label of each place where the words of a phrase stand, in order."""
    def place(word, i):
        start = F.lit(None).cast("struct<at:int,label:string>")
        for phrase, label in PHRASES.items():
            fits = word == phrase[-1]
            for back, earlier in enumerate(reversed(phrase[:-1]), 1):
                fits = fits & (F.get(found, i - back) == earlier)
            start = F.when(fits, F.struct((i - len(phrase) + 1).alias("at"),
                                          F.lit(label).alias("label"))).otherwise(start)
        return start
    return F.filter(F.transform(found, place), lambda p: p.isNotNull())


class Templates:
    """Notice templates, given as (label, text) pairs or a table with these columns."""

    def __init__(self, templates: list[tuple[str, str]] | DataFrame):
        if isinstance(templates, DataFrame):
            templates = [tuple(r) for r in templates.select("label", "text").collect()]
        known = [(label, text, template_words(text)) for label, text in templates]
        self.all = [t for t in known if t[2]]
        self.vocabulary = sorted({w for _, _, own in self.all for w in own})
        self.fewest = min((needed_words(len(own)) for _, _, own in self.all), default=1)

    def literal(self, order: dict[str, int] | None = None) -> Column:
        """An array with each template's words, the number needed and the length of its runs;
        given the global order, also the words one of which a block must hold."""
        def fields(n, text, own):
            needed = needed_words(len(own))
            yield from (F.lit(n).alias("of"), _literal(own).alias("own"),
                        F.lit(needed).alias("needed"), F.lit(run_words(text)).alias("length"))
            if order:
                prefix = sorted(own, key=order.get)[:len(own) - needed + 1]
                yield _literal(prefix).alias("prefix")
        return F.array(*[F.struct(*fields(n, text, own)) for n, (_, text, own) in enumerate(self.all)])


def _hits(found: Column, templates: Templates) -> Column:
    """All template words of a text (``word``) and their places (``at``), for texts that hold
    enough words of some template anywhere; null for the others."""
    words = F.array_intersect(found, _literal(templates.vocabulary))
    possible = let(words, lambda seen: F.exists(
        templates.literal(), lambda t: F.size(F.array_intersect(seen, t.own)) >= t.needed))
    def is_known(word):
        return word.isin(templates.vocabulary)
    at = F.filter(F.sequence(F.lit(0), F.size(found) - 1), lambda i: is_known(F.get(found, i)))
    return F.when(possible, F.struct(at.alias("at"), F.filter(found, is_known).alias("word")))


def _runs(hits: Column, templates: Column) -> Column:
    """Blocks (of, seen): the template's words in each run that may meet template ``of``."""
    def of_template(t):
        def near(word, i):
            # a run that holds the place lies within one run's length of it
            first = F.greatest(i - t.length + 2, F.lit(1))
            around = F.zip_with(F.slice(hits["at"], first, 2 * t.length - 1),
                                F.slice(hits["word"], first, 2 * t.length - 1),
                                lambda at, own: F.struct(at.alias("at"), own.alias("word")))
            return F.when(F.array_contains(t.prefix, word), F.filter(
                around, lambda h: (F.abs(h.at - F.get(hits["at"], i)) < t.length)
                & F.array_contains(t.own, h.word)))

        def cut(around):
            return F.transform(around, lambda first: F.array_distinct(F.transform(F.filter(
                around, lambda h: h.at.between(first.at, first.at + t.length - 1)), lambda h: h.word)))

        def enough(words):
            return F.size(words) >= t.needed
        places = F.filter(F.transform(hits["word"], near), lambda p: p.isNotNull() & enough(
            F.array_distinct(F.transform(p, lambda h: h.word))))
        met = F.array_distinct(F.filter(F.flatten(F.transform(places, cut)), enough))
        return F.transform(met, lambda seen: F.struct(t.of.alias("of"), seen.alias("seen")))
    return F.flatten(F.transform(templates, of_template))


def scan(docs: DataFrame, templates: list[tuple[str, str]] | DataFrame = TEMPLATES) -> DataFrame:
    """One narrow row per row of ``docs``: id, number of words, places that name a license,
    labels of the templates met and the highest share of a template found (0 if none is met)."""
    templates = Templates(templates)
    lower = F.translate(text_of("text"), UPPER, LOWER)
    lines = F.transform(F.split(lower, "\n"), lambda line: F.array_remove(F.split(line, BREAKS), ""))
    blocks = F.filter(F.transform(lines, lambda w: F.when(
        F.size(w) >= templates.fewest, F.array_intersect(w, _literal(templates.vocabulary)))),
        lambda seen: F.size(seen) >= templates.fewest)
    named = F.contains(lower, F.lit("license"))
    found = let(F.flatten(lines), lambda own: F.struct(
        F.size(own).cast("long").alias("n_words"), F.when(named, _named_places(own)).alias("places"),
        _hits(own, templates).alias("hits")))
    rows = saved(docs.select(
        "doc_id", *row_key(F.col("doc_id"), F.col("text"), F.col("source")), found.alias("found"),
        blocks.alias("lines")).select("doc_id", *KEY, "found.*", "lines"), "licenses")
    met = _met_templates(rows, templates)
    return rows.join(met, KEY, "left").select(
        "doc_id", "n_words", F.coalesce("places", F.array()).alias("places"),
        F.coalesce("met", F.array()).alias("met"), F.coalesce("score", F.lit(0.0)).alias("score"))


def _met_templates(rows: DataFrame, templates: Templates) -> DataFrame:
    """(row key, met, score) of the rows with a block that meets a template.

    A line may meet any template, a run only the one it was cut for."""
    words = F.concat(F.flatten("lines"), F.coalesce("hits.word", F.array()))
    # one row per template word at most
    seen = {r["word"]: r["n"] for r in rows.select(F.explode(words).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    order = sorted(templates.vocabulary, key=lambda w: (seen.get(w, 0), w))
    place = {w: i for i, w in enumerate(order)}
    prefixes = []
    for n, (label, _, own) in enumerate(templates.all):
        ordered, needed = sorted(own, key=place.get), needed_words(len(own))
        prefixes += [F.struct(F.lit(word).alias("word"), F.lit(at).alias("place"),
                              F.lit(n).alias("number"), F.lit(label).alias("label"),
                              F.lit(needed).alias("needed"), _literal(ordered).alias("template"))
                     for at, word in enumerate(ordered[:len(ordered) - needed + 1])]
    index = rows.sparkSession.range(1).select(F.inline(F.array(*prefixes)))
    runs = rows.where("hits IS NOT NULL").select(
        *KEY, F.inline(_runs(F.col("hits"), templates.literal(place))))
    blocks = runs.unionByName(rows.select(*KEY, F.lit(None).cast("int").alias("of"),
                                          F.explode("lines").alias("seen")))
    ordered = blocks.withColumn("seen", F.array_intersect(_literal(order), "seen"))
    enough = (F.size("seen") >= F.col("needed")) & (
        F.least(F.size("seen") - F.col("at"), F.size("template") - F.col("place")) >= F.col("needed"))
    own = F.coalesce(F.col("of") == F.col("number"), F.lit(True))
    shared = F.size(F.array_intersect("seen", "template"))
    return (ordered.select(*KEY, "of", "seen", F.posexplode("seen").alias("at", "word"))
            .join(F.broadcast(index), "word").where(own & enough & (shared >= F.col("needed")))
            .groupBy(*KEY).agg(F.collect_set("label").alias("met"),
                               F.max(shared / F.size("template")).alias("score")))
